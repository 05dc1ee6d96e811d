"""Merging delivered loan files, with small files made up for the test."""

import datetime

from tallyframe.plans.reloads import reload_from_files

PRODUCT = "product_rk bigint, product_name string, effective_from_date date, effective_to_date date"
DEAL = (
    "deal_rk bigint, deal_num string, deal_name string, deal_sum double, client_rk bigint, account_rk bigint, agreement_rk bigint, deal_start_date date, "
    "department_rk bigint, product_rk bigint, deal_type_cd string, effective_from_date date, effective_to_date date"
)
HOLIDAY = (
    "deal_rk bigint, loan_holiday_type_cd string, loan_holiday_start_date date, loan_holiday_finish_date date, loan_holiday_fact_finish_date date, "
    "loan_holiday_finish_flg boolean, loan_holiday_last_possible_date date, effective_from_date date, effective_to_date date"
)
JAN, FEB, END = datetime.date(2023, 1, 1), datetime.date(2023, 2, 1), datetime.date(2999, 12, 31)


def product_file(path, *rows):
    path.write_text("\r\n".join(["product_rk,product_name,effective_from_date,effective_to_date", *rows]) + "\r\n", encoding="cp1251")
    return str(path)


def test_each_version_knows_its_file(spark, tmp_path):
    stored = {
        "product": spark.createDataFrame([(1, "Ипотека", JAN, END), (2, "б", JAN, END), (3, None, JAN, END), (3, "а", JAN, END)], PRODUCT),
        "deal_info": spark.createDataFrame([(7, "n", "d", 1.0, 1, 1, 1, None, 1, 4, "t", FEB, END)], DEAL),
    }
    files = {
        "first": product_file(tmp_path / "1.csv", "1,Ипотека,2023-01-01,2999-12-31", '2,"новое, имя",2023-01-01,2999-12-31', "4,г,2023-02-01,2999-12-31"),
        "second": product_file(tmp_path / "2.csv", "4,Г,2023-02-01,2999-12-31", "3,,2023-01-01,2999-12-31", "2,б,2023-01-01,2999-12-31"),
    }
    target = str(tmp_path / "merged")
    found = reload_from_files(spark, stored, {"product": files, "deal_info": {}}, spark.createDataFrame([], HOLIDAY), target)
    assert sorted(map(tuple, found.collect())) == [("deal_info", FEB, 1, 0, 0, 1), ("product", JAN, 3, 0, 1, 3), ("product", FEB, 0, 1, 0, 1)]
    merged = {r.product_rk: (r.product_name, r.loaded_from) for r in spark.read.parquet(f"{target}/product").collect()}
    assert merged == {1: ("Ипотека", None), 2: ("б", "second"), 3: (None, None), 4: ("Г", "second")}
    mart = spark.read.parquet(f"{target}/loan_holiday_info").collect()
    assert [(r.deal_rk, r.product_name) for r in mart] == [(7, "Г")]
