"""Keyed merges (upserts) of versioned records.

A merge applies one or more batches, in order, to a stored table. A batch
row with a new key is inserted; a batch row with a stored key replaces the
stored row only when the change test of ``tallyframe.functions.compare``
says it changed; stored rows no batch mentions stay. Nothing is deleted.

The plan unions the stored table and the batches, tags each with its
position in the sequence, and runs one window per key ordered by that
position. A key has at most one row per input after the uniqueness guard,
so a window holds at most ``len(frames)`` rows: hot keys cannot pile up in
one task, and the whole merge is a single shuffle on the key. Under the
``sentinel`` and ``null_safe`` rules "the current row changed" equals "this
row differs from the row before it", so the surviving row is the last row
that differed from its predecessor. The ``bare`` rule is not transitive (a
NULL matches everything), so with it and more than one batch the batches
are applied one after another, each as a full outer join on the key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.compare import BARE, NULL_SAFE, SENTINEL, changed

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
RETAINED = "retained"
ACTIONS = (INSERTED, UPDATED, UNCHANGED, RETAINED)
# Batches applied one after another between lineage cuts.
FOLD_CHECKPOINT_EVERY = 8


@dataclass(frozen=True)
class MergeRules:
    """Match key and per-column change rules of one keyed table."""

    keys: tuple[str, ...]
    rules: Mapping[str, str] = field(default_factory=dict)

    def with_rule(self, rule: str) -> "MergeRules":
        """The same columns, all compared under ``rule``."""
        return MergeRules(self.keys, {c: rule for c in self.rules})


def _sequence(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of ``frames`` tagged with their position (``_seq``) and ``_stored`` for the first."""
    cols = frames[0].columns
    tagged = [f.select(*cols, F.lit(i).alias("_seq"), F.lit(i == 0).alias("_stored")) for i, f in enumerate(frames)]
    u = tagged[0]
    for t in tagged[1:]:
        u = u.unionByName(t)
    return u


def _annotated(u: DataFrame, cols: Sequence[str], rules: MergeRules) -> DataFrame:
    """Rows tagged with ``_seq``/``_stored`` plus per-row merge bookkeeping columns."""
    keys = list(rules.keys)
    types = {f.name: f.dataType for f in u.schema.fields}
    w = Window.partitionBy(*keys).orderBy("_seq")
    prev_seq = F.lag("_seq").over(w)
    guard = F.when(
        prev_seq == F.col("_seq"),
        F.raise_error(F.concat(F.lit("merge input holds a key twice: "), F.to_json(F.struct(*keys)))),
    )
    with_prev = u.withColumn("_prev", F.lag(F.struct(*cols)).over(w))
    is_start = F.col("_prev").isNull() | changed("_prev", "_cur", rules.rules, types)
    return (
        with_prev.withColumn("_cur", F.struct(*cols))
        .withColumn("_ok", F.coalesce(guard, F.lit(True)))
        .withColumn("_start", is_start)
    )


def _final_rows(annotated: DataFrame, cols: Sequence[str], rules: MergeRules) -> DataFrame:
    per_key = Window.partitionBy(*rules.keys)
    last_start = F.max(F.when(F.col("_start"), F.col("_seq"))).over(per_key)
    return (
        annotated.withColumn("_last_start", last_start)
        .where(F.col("_ok") & (F.col("_seq") == F.col("_last_start")))
        .select(*cols)
    )


def _key_flags(annotated: DataFrame, rules: MergeRules) -> DataFrame:
    return annotated.where(F.col("_ok")).groupBy(*rules.keys).agg(
        F.max("_stored").alias("_stored"),
        F.max(~F.col("_stored")).alias("_batched"),
        F.max(~F.col("_stored") & F.col("_start")).alias("_changed"),
    )


def _sequential(rules: MergeRules, n_frames: int) -> bool:
    return n_frames > 2 and BARE in rules.rules.values()


def _guarded(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys)
    message = F.concat(F.lit("merge input holds a key twice: "), F.to_json(F.struct(*keys)))
    ok = F.coalesce(F.when(F.count(F.lit(1)).over(w) > 1, F.raise_error(message)), F.lit(True))
    return df.withColumn("_ok", ok).where("_ok").drop("_ok")


def _fold(frames: Sequence[DataFrame], rules: MergeRules) -> DataFrame:
    """Batches applied one at a time; keeps per-key action flags next to the rows."""
    keys = list(rules.keys)
    cols = frames[0].columns
    types = {f.name: f.dataType for f in frames[0].schema.fields}
    state = _guarded(frames[0], keys).select(
        *cols, F.lit(True).alias("_stored"), F.lit(False).alias("_batched"), F.lit(False).alias("_changed")
    )
    for i, batch in enumerate(frames[1:], start=1):
        if i % FOLD_CHECKPOINT_EVERY == 0:
            # Cut the lineage of long batch sequences (reliable checkpoint on shared storage).
            state = state.checkpoint()
        t = state.select(F.struct(*cols).alias("_t"), *[F.col(k).alias(f"_tk_{k}") for k in keys], "_stored", "_batched", "_changed")
        b = _guarded(batch, keys).select(F.struct(*cols).alias("_b"), *[F.col(k).alias(f"_bk_{k}") for k in keys])
        cond = [t[f"_tk_{k}"] == b[f"_bk_{k}"] for k in keys]
        j = t.join(b, cond, "full_outer")
        has_t, has_b = F.col("_t").isNotNull(), F.col("_b").isNotNull()
        take_b = ~has_t | (has_b & changed("_t", "_b", rules.rules, types))
        row = F.when(take_b, F.col("_b")).otherwise(F.col("_t"))
        state = j.select(
            *[row[c].alias(c) for c in cols],
            F.coalesce(F.col("_stored"), F.lit(False)).alias("_stored"),
            (F.coalesce(F.col("_batched"), F.lit(False)) | (has_t & has_b)).alias("_batched"),
            (F.coalesce(F.col("_changed"), F.lit(False)) | (has_t & has_b & take_b)).alias("_changed"),
        )
    return state


def merge_versions(frames: Sequence[DataFrame], rules: MergeRules) -> DataFrame:
    """Apply ``frames[1:]`` in order to the stored table ``frames[0]``.

    All frames need the same columns; each must hold a key at most once
    (the plan fails otherwise).
    """
    cols = frames[0].columns
    if _sequential(rules, len(frames)):
        return _fold(frames, rules).select(*cols)
    return _final_rows(_annotated(_sequence(frames), cols, rules), cols, rules)


def merge_traced(frames: Sequence[DataFrame], rules: MergeRules) -> DataFrame:
    """The rows of ``merge_versions``, each with where it comes from.

    ``from_batch`` is the number of the batch that added or last replaced the row (0: it
    stands as stored), ``was_stored`` tells whether the stored table had its key.
    """
    if _sequential(rules, len(frames)):
        raise ValueError("batches under the bare rule have to be merged one at a time")
    cols = frames[0].columns
    per_key = Window.partitionBy(*rules.keys)
    rows = _annotated(_sequence(frames), cols, rules).withColumns(
        {"was_stored": F.max("_stored").over(per_key), "from_batch": F.max(F.when(F.col("_start"), F.col("_seq"))).over(per_key)}
    )
    return rows.where(F.col("_ok") & (F.col("_seq") == F.col("from_batch"))).select(*cols, "from_batch", "was_stored")


def merge_loads(df: DataFrame, load_col: str, rules: MergeRules) -> DataFrame:
    """Merge every load of one table in a single pass: the earliest is stored, the rest are batches.

    ``df`` holds all loads, told apart by ``load_col``, whose order is the order
    in which they apply; rows without a load are left out. The table is shuffled
    once by key, however many loads there are. Rules that never fire on NULL
    need one batch at a time: use ``merge_versions`` for them.
    """
    cols = [c for c in df.columns if c != load_col]
    return _final_rows(_annotated(_tag_loads(df, load_col, rules), cols, rules), cols, rules)


def _tag_loads(df: DataFrame, load_col: str, rules: MergeRules) -> DataFrame:
    if BARE in rules.rules.values():
        raise ValueError("loads under the bare rule have to be merged one at a time")
    stored = df.agg(F.min(load_col)).first()[0]
    tagged = df.where(F.col(load_col).isNotNull()).withColumnRenamed(load_col, "_seq")
    return tagged.withColumn("_stored", F.col("_seq") == F.lit(stored))


def upsert(target: DataFrame, batch: DataFrame, rules: MergeRules) -> DataFrame:
    """Merge one batch into ``target`` by key under ``rules``."""
    return merge_versions([target, batch], rules)


def merge_marked(target: DataFrame, batch: DataFrame, rules: MergeRules) -> DataFrame:
    """The rows of ``upsert``, each with the ``action`` that made it.

    One row per key: ``inserted``, ``updated``, ``unchanged`` (in both, and the
    stored row stays) or ``retained`` (not in the batch).
    """
    cols = target.columns
    types = {f.name: f.dataType for f in target.schema.fields}
    t = _guarded(target, rules.keys).select(F.struct(*cols).alias("_t"))
    b = _guarded(batch, rules.keys).select(F.struct(*cols).alias("_b"))
    both = t.join(b, [F.col(f"_t.{k}") == F.col(f"_b.{k}") for k in rules.keys], "full_outer")
    action = (
        F.when(F.col("_t").isNull(), INSERTED)
        .when(F.col("_b").isNull(), RETAINED)
        .when(changed("_t", "_b", rules.rules, types), UPDATED)
        .otherwise(UNCHANGED)
    )
    row = F.when(F.col("action").isin(INSERTED, UPDATED), F.col("_b")).otherwise(F.col("_t"))
    return both.withColumn("action", action).select(*[row[c].alias(c) for c in cols], "action")


def merge_actions(frames: Sequence[DataFrame], rules: MergeRules) -> DataFrame:
    """Keys per action of a merge, always four rows (counts may be 0).

    inserted: keys absent from the stored table; updated: stored keys some
    batch changed; unchanged: stored keys matched but never changed;
    retained: stored keys no batch mentions.
    """
    if _sequential(rules, len(frames)):
        per_key = _fold(frames, rules)
    else:
        per_key = _key_flags(_annotated(_sequence(frames), frames[0].columns, rules), rules)
    return _action_counts(per_key)


def merge_load_actions(df: DataFrame, load_col: str, rules: MergeRules) -> DataFrame:
    """``merge_actions`` for all loads of one table, read in a single pass (see ``merge_loads``)."""
    cols = [c for c in df.columns if c != load_col]
    return _action_counts(_key_flags(_annotated(_tag_loads(df, load_col, rules), cols, rules), rules))


def _action_counts(per_key: DataFrame) -> DataFrame:
    counts = per_key.agg(
        F.count_if(~F.col("_stored")).alias(INSERTED),
        F.count_if(F.col("_stored") & F.col("_changed")).alias(UPDATED),
        F.count_if(F.col("_stored") & F.col("_batched") & ~F.col("_changed")).alias(UNCHANGED),
        F.count_if(F.col("_stored") & ~F.col("_batched")).alias(RETAINED),
    )
    stack = ", ".join(f"'{a}', {a}" for a in ACTIONS)
    return counts.selectExpr(f"stack({len(ACTIONS)}, {stack}) as (action, key_count)")


# Change rules of the warehouse's keyed tables.
BALANCE_RULES = MergeRules(("on_date", "account_rk"), {"currency_rk": SENTINEL, "balance_out": SENTINEL})
ACCOUNT_RULES = MergeRules(
    ("data_actual_date", "account_rk"),
    {
        "data_actual_end_date": BARE,
        "account_number": SENTINEL,
        "char_type": SENTINEL,
        "currency_rk": SENTINEL,
        "currency_code": SENTINEL,
    },
)
CURRENCY_RULES = MergeRules(
    ("currency_rk", "data_actual_date"),
    {"data_actual_end_date": BARE, "currency_code": SENTINEL, "code_iso_char": SENTINEL},
)
EXCHANGE_RATE_RULES = MergeRules(
    ("data_actual_date", "currency_rk"),
    {"data_actual_end_date": BARE, "reduced_cource": SENTINEL, "code_iso_num": SENTINEL},
)
LEDGER_ACCOUNT_RULES = MergeRules(
    ("ledger_account", "start_date"),
    {
        "end_date": BARE,
        **{
            c: SENTINEL
            for c in (
                "chapter",
                "chapter_name",
                "section_number",
                "section_name",
                "subsection_name",
                "ledger1_account",
                "ledger1_account_name",
                "ledger_account_name",
                "characteristic",
            )
        },
    },
)
DEAL_RULES = MergeRules(
    ("deal_rk", "effective_from_date"),
    {
        **{
            c: SENTINEL
            for c in (
                "deal_num",
                "deal_name",
                "deal_sum",
                "client_rk",
                "account_rk",
                "agreement_rk",
                "department_rk",
                "product_rk",
                "deal_type_cd",
            )
        },
        "deal_start_date": NULL_SAFE,
        "effective_to_date": NULL_SAFE,
    },
)
PRODUCT_RULES = MergeRules(
    ("product_rk", "effective_from_date"), {"product_name": SENTINEL, "effective_to_date": NULL_SAFE}
)
DICT_CURRENCY_RULES = MergeRules(
    ("currency_cd", "currency_name"), {"effective_from_date": NULL_SAFE, "effective_to_date": NULL_SAFE}
)
