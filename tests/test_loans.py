import datetime as dt

import pytest
from tallyframe.operators.dedup import keep_first, surplus_rows
from tallyframe.plans import clients, loans

QUERIES = [
    (loans, "deal_dedup"),
    (loans, "product_dedup"),
    (loans, "upsert_deals"),
    (loans, "upsert_products"),
    (loans, "upsert_deal_actions"),
    (loans, "deal_change_log"),
    (loans, "loan_holiday_info"),
    (loans, "loan_holiday_preview"),
    (loans, "loan_holiday_exposure"),
    (loans, "reload_loan_sources"),
    (loans, "missing_versions"),
    (loans, "deal_effective_dates"),
    (loans, "deal_versions_without_product"),
    (loans, "holiday_fanout"),
    (loans, "loan_source_key_profile"),
    (clients, "client_surplus_rows"),
    (clients, "dedup_client_mart"),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_approx_key_profile_within_five_percent(spark, data_root, sf):
    data_dir = f"{data_root}/{sf}"
    approx = {r.table_name: r for r in loans.approx_key_profile(spark, data_dir).collect()}
    exact = {}
    for r in loans.loan_source_key_profile(spark, data_dir).collect():
        exact.setdefault(r.table_name, [0, None])[0] += r.row_count
    for name, df, keys in loans._profiled_sources(spark, data_dir):
        distinct = df.select(*keys).distinct().count()
        assert approx[name].row_count == exact[name][0]
        assert abs(approx[name].approx_distinct_keys - distinct) <= 0.05 * distinct


def test_null_start_date_wins_deal_dedup(spark):
    rows = [
        (dt.date(2023, 12, 31), 1, "a", "n", 1.0, 1, 1, 1, None, 1, 1, "T", dt.date(2023, 1, 1), dt.date(2023, 1, 31)),
        (dt.date(2023, 12, 31), 1, "a", "n", 1.0, 1, 1, 1, dt.date(2023, 5, 1), 1, 1, "T", dt.date(2023, 1, 1), dt.date(2023, 1, 31)),
    ]
    schema = (
        "load_date date, deal_rk long, deal_num string, deal_name string, deal_sum double, client_rk long, "
        "account_rk long, agreement_rk long, deal_start_date date, department_rk long, product_rk long, "
        "deal_type_cd string, effective_from_date date, effective_to_date date"
    )
    out = loans.dedup_deals(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 1 and out[0].deal_start_date is None


def test_dedup_survivor_ignores_partitioning(spark, data_root):
    clients_df = spark.read.parquet(f"{data_root}/odd/dm_client.parquet")
    a = {tuple(r) for r in keep_first(clients_df, clients.CLIENT_KEY, clients.client_order(clients_df)).collect()}
    shuffled = clients_df.repartition(7).sortWithinPartitions("phone")
    b = {tuple(r) for r in keep_first(shuffled, clients.CLIENT_KEY, clients.client_order(shuffled)).collect()}
    assert a == b


def test_survivors_plus_surplus_equal_input(spark, data_root):
    from collections import Counter

    df = spark.read.parquet(f"{data_root}/odd/dm_client.parquet")
    survivors = keep_first(df, clients.CLIENT_KEY, clients.client_order(df))
    surplus = surplus_rows(df, clients.CLIENT_KEY, clients.client_order(df))
    assert Counter(map(tuple, survivors.collect())) + Counter(map(tuple, surplus.collect())) == Counter(map(tuple, df.collect()))
