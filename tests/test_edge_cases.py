"""Small hand-built inputs with the awkward cases each operator must get right."""

import datetime as dt
import random
from collections import Counter

import pytest

from tallyframe.functions.compare import NULL_SAFE
from tallyframe.functions.dates import is_bad_date, parse_date
from tallyframe.operators.dedup import drop_repeated_keys
from tallyframe.operators.ledger import account_balance_daily, form_101
from tallyframe.operators.marts import balance_turnover, loan_holiday_info
from tallyframe.operators.merge import (
    BALANCE_RULES,
    EXCHANGE_RATE_RULES,
    PRODUCT_RULES,
    MergeRules,
    merge_actions,
    merge_versions,
    upsert,
)
from tallyframe.operators.quality import guard_unique_key
from tallyframe.operators.temporal import replace_period

D = dt.date


def test_repeated_rate_key_drops_every_copy(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 3.0), ("c", 4.0), ("c", 4.0)], "k string, v double")
    assert sorted(tuple(r) for r in drop_repeated_keys(df, ["k"]).collect()) == [("b", 3.0), ("c", 4.0)]


BAL = "on_date date, account_rk long, currency_rk long, balance_out double"


def _merge(spark, target, batch, rules=BALANCE_RULES, schema=BAL):
    out = upsert(spark.createDataFrame(target, schema), spark.createDataFrame(batch, schema), rules)
    return sorted(tuple(r) for r in out.collect())


def test_null_against_zero_is_no_change_under_sentinel(spark):
    day = D(2017, 12, 31)
    assert _merge(spark, [(day, 1, 5, None)], [(day, 1, 5, 0.0)]) == [(day, 1, 5, None)]
    assert _merge(spark, [(day, 1, 5, None)], [(day, 1, 5, 0.0)], BALANCE_RULES.with_rule(NULL_SAFE)) == [(day, 1, 5, 0.0)]


def test_value_to_null_is_a_change(spark):
    day = D(2017, 12, 31)
    assert _merge(spark, [(day, 1, 5, 5.0)], [(day, 1, 5, None)]) == [(day, 1, 5, None)]


RATE = "data_actual_date date, data_actual_end_date date, currency_rk long, reduced_cource double, code_iso_num string"


def test_end_date_turning_null_alone_is_no_change(spark):
    old = [(D(2018, 1, 1), None, 44, 57.0, "840")]
    assert _merge(spark, old, [(D(2018, 1, 1), D(2018, 1, 2), 44, 57.0, "840")], EXCHANGE_RATE_RULES, RATE) == old
    changed = [(D(2018, 1, 1), D(2018, 1, 2), 44, 58.0, "840")]
    assert _merge(spark, old, changed, EXCHANGE_RATE_RULES, RATE) == changed


def test_product_end_date_from_null_is_a_change(spark):
    schema = "product_rk long, product_name string, effective_from_date date, effective_to_date date"
    new = [(1, "p", D(2023, 1, 1), D(2023, 1, 31))]
    assert _merge(spark, [(1, "p", D(2023, 1, 1), None)], new, PRODUCT_RULES, schema) == new


def test_two_batch_rows_with_one_key_fail(spark):
    day = D(2017, 12, 31)
    with pytest.raises(Exception, match="holds a key twice"):
        _merge(spark, [(day, 1, 5, 1.0)], [(day, 1, 5, 2.0), (day, 1, 5, 3.0)])


def _fold(loads, keys, rules):
    """Brute-force sequential upsert: apply each batch to a dict, row by row."""

    def norm(row, c, rule):
        v = row[c]
        if rule == "sentinel":
            return 0 if v is None else v
        return v

    def changed(a, b):
        for c, rule in rules.items():
            x, y = norm(a, c, rule), norm(b, c, rule)
            if rule == "bare":
                if x is not None and y is not None and x != y:
                    return True
            elif x != y:
                return True
        return False

    state, actions = {}, {}
    for i, load in enumerate(loads):
        for row in load:
            k = tuple(row[c] for c in keys)
            if k not in state:
                state[k] = row
                actions.setdefault(k, "inserted" if i else "retained")
            elif changed(state[k], row):
                state[k] = row
                if actions[k] in ("retained", "unchanged"):
                    actions[k] = "updated"
            elif actions[k] == "retained":
                actions[k] = "unchanged"
    return state, Counter(actions.values())


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("b_rule", ["bare", "sentinel", "null_safe"])
def test_multi_batch_merge_equals_sequential_fold(spark, seed, b_rule):
    rnd = random.Random(seed)
    rules = {"a": "sentinel", "b": b_rule, "c": "null_safe"}
    loads = []
    for _ in range(4):
        keys = rnd.sample(range(30), 18)
        loads.append(
            [
                {"k": k, "a": rnd.choice([None, 0, 1]), "b": rnd.choice([None, 1, 2]), "c": rnd.choice([None, 1])}
                for k in keys
            ]
        )
    frames = [spark.createDataFrame([(r["k"], r["a"], r["b"], r["c"]) for r in load], "k long, a long, b long, c long") for load in loads]
    merge_rules = MergeRules(("k",), rules)
    expected, counts = _fold(loads, ["k"], rules)
    got = {r.k: r.asDict() for r in merge_versions(frames, merge_rules).collect()}
    assert got == {k[0]: v for k, v in expected.items()}
    got_counts = {r.action: r.key_count for r in merge_actions(frames, merge_rules).collect()}
    assert got_counts == {a: counts.get(a, 0) for a in ("inserted", "updated", "unchanged", "retained")}


def test_deal_without_holiday_and_product_a_day_off(spark):
    deals = spark.createDataFrame(
        [(1, "N1", "d", 1.0, 7, 8, 9, D(2022, 1, 1), 3, 5, "T", D(2023, 2, 1), D(2023, 2, 28))],
        "deal_rk long, deal_num string, deal_name string, deal_sum double, client_rk long, account_rk long, "
        "agreement_rk long, deal_start_date date, department_rk long, product_rk long, deal_type_cd string, "
        "effective_from_date date, effective_to_date date",
    )
    holidays = spark.createDataFrame(
        [], "deal_rk long, loan_holiday_type_cd string, loan_holiday_start_date date, loan_holiday_finish_date date, "
        "loan_holiday_fact_finish_date date, loan_holiday_finish_flg boolean, loan_holiday_last_possible_date date, "
        "effective_from_date date, effective_to_date date",
    )
    products = spark.createDataFrame([(5, "p", D(2023, 1, 31), D(2023, 2, 28))], "product_rk long, product_name string, effective_from_date date, effective_to_date date")
    out = loan_holiday_info(deals, holidays, products).collect()
    assert len(out) == 1
    assert out[0].effective_from_date is None and out[0].effective_to_date is None and out[0].product_name is None
    assert out[0].deal_number == "N1"


def test_balance_mart_renamed_code_unknown_code_and_no_balances(spark):
    accounts = spark.createDataFrame([(1, "810", 10), (2, "999", 20), (3, None, 30)], "account_rk long, currency_cd string, department_rk long")
    dictionary = spark.createDataFrame(
        [("810", "Рубль", None, None), ("810", "Рубль РФ", None, None)],
        "currency_cd string, currency_name string, effective_from_date date, effective_to_date date",
    )
    balances = spark.createDataFrame(
        [(1, D(2023, 1, 1), 1.0, 2.0), (2, D(2023, 1, 1), 3.0, 4.0)],
        "account_rk long, effective_date date, account_in_sum double, account_out_sum double",
    )
    out = Counter((r.account_rk, r.currency_name, r.effective_date) for r in balance_turnover(accounts, balances, dictionary).collect())
    assert out == Counter(
        {(1, "Рубль", D(2023, 1, 1)): 1, (1, "Рубль РФ", D(2023, 1, 1)): 1, (2, "-1", D(2023, 1, 1)): 1, (3, "-1", None): 1}
    )


def test_date_texts(spark):
    df = spark.createDataFrame([("31.12.2017",), ("9.1.2018",), ("31.02.2018",), (" 2018-01-05",), ("",), (None,)], "s string")
    got = [(r.d, r.bad) for r in df.select(parse_date("s").alias("d"), is_bad_date("s").alias("bad")).collect()]
    assert got == [(D(2017, 12, 31), False), (D(2018, 1, 9), False), (None, True), (D(2018, 1, 5), False), (None, False), (None, False)]


ACC = "data_actual_date date, data_actual_end_date date, account_rk long, account_number string, char_type string, currency_rk long, currency_code string"
POST = "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount double, debet_amount double"


@pytest.mark.parametrize("char_type,plain,base", [("А", 120.0, 240.0), ("П", 80.0, 160.0)])
def test_opening_plus_signed_turnover(spark, char_type, plain, base):
    accounts = spark.createDataFrame([(D(2017, 1, 1), D(2050, 12, 31), 1, "40702840000000000001", char_type, 7, "840")], ACC)
    snapshots = spark.createDataFrame([(D(2017, 12, 31), 1, 7, 100.0)], BAL)
    # debit 30 and credit 10 on the first day, against a made-up counter-account
    postings = spark.createDataFrame([(D(2018, 1, 1), 2, 1, 30.0, 30.0), (D(2018, 1, 1), 1, 2, 10.0, 10.0)], POST)
    rates = spark.createDataFrame([(D(2017, 12, 1), None, 7, 2.0, "840")], RATE)
    out = account_balance_daily(postings, snapshots, accounts, rates, "2017-12-31", "2018-01-02")
    day = {r.on_date: r for r in out.where("account_rk = 1").collect()}
    assert (day[D(2017, 12, 31)].balance_out, day[D(2017, 12, 31)].balance_out_base) == (100.0, 200.0)
    assert (day[D(2018, 1, 2)].balance_out, day[D(2018, 1, 2)].balance_out_base) == (plain, base)
    chart = spark.createDataFrame(
        [("Б", 40702, char_type, D(2015, 1, 1), None)],
        "chapter string, ledger_account int, characteristic string, start_date date, end_date date",
    )
    report = form_101(out, chart, "2018-01-01", "2018-01-02").where("ledger_account = '40702'").collect()[0]
    assert (report.balance_in_foreign, report.turn_deb_foreign, report.turn_cre_foreign) == (200.0, 60.0, 20.0)
    assert report.balance_out_total == base and report.balance_in_local == 0.0


def test_rerun_drops_days_that_lost_their_rows(spark):
    mart = spark.createDataFrame([(D(2018, 1, 1), 1, 1.0), (D(2018, 1, 2), 1, 2.0), (D(2018, 1, 3), 1, 3.0)], "on_date date, account_rk long, v double")
    fresh = spark.createDataFrame([(D(2018, 1, 3), 1, 9.0)], "on_date date, account_rk long, v double")
    out = sorted(tuple(r) for r in replace_period(mart, fresh, "on_date", "2018-01-02", "2018-01-03").collect())
    assert out == [(D(2018, 1, 1), 1, 1.0), (D(2018, 1, 3), 1, 9.0)]


def test_identical_postings_collapse_unless_dedup_is_off(spark, tmp_path):
    import dataclasses

    from tallyframe.operators.conform import typed_versions
    from tallyframe.sources.specs import POSTING

    # two made-up identical payments in one file
    raw = spark.createDataFrame([("5.1.2018", 1, 2, 10.0, 10.0), ("05.01.2018", 1, 2, 10.0, 10.0)],
                                "oper_date string, credit_account_rk long, debet_account_rk long, credit_amount double, debet_amount double")
    assert typed_versions(raw, POSTING).count() == 1
    assert typed_versions(raw, dataclasses.replace(POSTING, dedupe_rows=False)).count() == 2


def test_recommended_settings_respect_cluster_settings(spark):
    from tallyframe.session import apply_recommended, shuffle_partitions

    assert shuffle_partitions(100 * 1024**4) == 409600
    assert shuffle_partitions(10) == 200
    changed = apply_recommended(spark)
    # the test session names its own time zone; it must not be overridden
    assert "spark.sql.session.timeZone" not in changed
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"


def test_key_guard_passes_unique_rows_and_fails_however_the_result_is_used(spark):
    ok = spark.createDataFrame([(1, None), (2, "b"), (3, "c")], "k long, v string")
    guarded = guard_unique_key(ok, ["k"], "t")
    assert sorted(guarded.collect(), key=lambda r: r.k) == sorted(ok.collect(), key=lambda r: r.k)
    assert guarded.count() == 3
    # Two different rows under k = 1, and a NULL key held twice.
    bad = spark.createDataFrame([(1, "a"), (1, "b"), (None, "x"), (None, "y"), (2, "c")], "k long, v string")
    for use in (
        lambda g: g.collect(),
        lambda g: g.count(),
        lambda g: g.select("v").distinct().collect(),
    ):
        with pytest.raises(Exception, match="two different rows"):
            use(guard_unique_key(bad, ["k"], "t"))
    # A filter on the key reaches the check too: only the keys read are checked.
    assert [tuple(r) for r in guard_unique_key(bad, ["k"], "t").where("k = 2").collect()] == [(2, "c")]
