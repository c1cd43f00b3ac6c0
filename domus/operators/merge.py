"""Merging landed listing batches into the listings table and its price history.

The merge is one classification of the batch against the active listings:

1. Lines without a code are rejected. Per code, the line last by
   (load_date, file_name, line_no) wins; the others are rejected as superseded.
   The winner is found with a ``max(struct(...))`` aggregate, which Spark
   pre-aggregates on the map side, so a code re-sent a million times costs one
   partial row per task instead of one hot reducer.
2. Each winner is left-joined to the active listings with its code. No match:
   the code is inserted under a new id. A match whose unit price differs
   (null-safe): that listing takes the batch price and unit price. Otherwise the
   line is unchanged. Retired rows are never touched.
3. The new listings table, the appended history rows and the per-line report all
   derive from that one classified frame.

Ids are consecutive by (load_date, file_name, line_no), starting above every
stored id, so a recomputation after a lost executor gives the same ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus import schemas as S
from domus.functions import active, price_from_unit, same_value
from domus.operators.clean import BATCH_ORDER
from domus.operators.joins import join_small
from domus.operators.keys import assign_ids, next_id, stage

CODE = "code_vivienda"
LINE_KEY = ["file_name", "line_no"]


def _ts(now: str | Column) -> Column:
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp_ntz")


@dataclass
class Classified:
    """One classification of a batch against the listings."""

    batch: DataFrame  # the cleaned lines
    lines: DataFrame  # every distinct batch line: lineage, code, action, reason
    pairs: DataFrame  # each winning line with each active listing of its code (or none)

    @property
    def inserts(self) -> DataFrame:
        """Winning lines whose code has no active listing (cleaned columns)."""
        return inserts_of(self.pairs)

    @property
    def updates(self) -> DataFrame:
        """(winning line, active listing) pairs whose unit price differs."""
        return updates_of(self.pairs)


class MergeResult:
    """The outputs of one merge, all derived from one classification.

    The report needs only the classification; the new tables (which assign ids
    and so run jobs) are built the first time they are asked for.
    """

    def __init__(self, classified: "Classified", listings: DataFrame, history: DataFrame, now: str | Column):
        self.classified = classified
        self._listings, self._history, self._now = listings, history, now

    @property
    def report(self) -> DataFrame:
        """One row per distinct batch line: file_name, line_no, code, action, reason."""
        return self.classified.lines

    @property
    def rejects(self) -> DataFrame:
        """The report's rejected lines. The winners are those of the written pairs, not searched for again."""
        return losing_lines(self.classified.batch, self._pairs)

    @cached_property
    def _pairs(self) -> DataFrame:
        # Written once: both tables and their ids derive from this one copy.
        return stage(self.classified.pairs, "merge-pairs")

    @cached_property
    def _inserted(self) -> DataFrame:
        return with_new_ids(inserts_of(self._pairs), next_id(self._listings, "id_vivienda"))

    @cached_property
    def listings(self) -> DataFrame:
        """The whole new listings table."""
        updated = apply_updates(self._listings, updates_of(self._pairs), self._now)
        return updated.unionByName(as_listing_rows(self._inserted, self._now))

    @cached_property
    def new_history(self) -> DataFrame:
        """The appended history rows: one per insert and per price update."""
        log_source = self._inserted.select(*BATCH_ORDER, "id_vivienda", "precio_pounds", CODE).unionByName(
            updates_of(self._pairs).select(*BATCH_ORDER, "id_vivienda", "precio_pounds", CODE)
        )
        return history_rows(
            log_source, [*BATCH_ORDER, "id_vivienda"], next_id(self._history, "id_precio"), _ts(self._now)
        )

    @property
    def history(self) -> DataFrame:
        """The whole new history table."""
        return self._history.select(*S.HISTORY_COLUMNS).unionByName(self.new_history)


def batch_winners(batch: DataFrame) -> DataFrame:
    """Key of the winning line of each non-null code: the last by (load_date, file_name, line_no)."""
    return (
        batch.filter(F.col(CODE).isNotNull())
        .groupBy(CODE)
        .agg(F.max(F.struct(*BATCH_ORDER)).alias("_w"))
        .select(
            F.col("_w.file_name").alias("file_name"),
            F.col("_w.line_no").alias("line_no"),
        )
    )


def winning_lines(batch: DataFrame) -> DataFrame:
    """The winning line of each non-null code with all its columns, shuffled once."""
    line = F.struct(*BATCH_ORDER, *[c for c in batch.columns if c not in BATCH_ORDER])
    by_code = batch.filter(F.col(CODE).isNotNull()).groupBy(F.col(CODE).alias("_code"))
    return by_code.agg(F.max(line).alias("_line")).select("_line.*")


def losing_lines(batch: DataFrame, winners: DataFrame) -> DataFrame:
    """Each line of the batch that is none of the ``winners``, once, with the reason."""
    lines = batch.select(*LINE_KEY, CODE).dropDuplicates(LINE_KEY).join(winners.select(*LINE_KEY), LINE_KEY, "left_anti")
    return lines.select(
        *LINE_KEY,
        CODE,
        F.lit("rejected").alias("action"),
        F.when(F.col(CODE).isNull(), F.lit("null_code")).otherwise(F.lit("superseded")).alias("reason"),
    )


def classify(batch: DataFrame, listings: DataFrame, active_only: bool = True) -> Classified:
    """Classify cleaned lines (see :func:`domus.operators.clean.clean_listings`), each with its load date.

    Copies of a line count once. Only the pairs carry whole lines, through one aggregate by
    code; the report needs a few of their columns.
    Codes are matched against active listings; with ``active_only=False`` retired
    listings are matched (and updated) too.
    """
    candidates = listings.filter(active()) if active_only else listings
    stored = candidates.filter(F.col(CODE).isNotNull()).select(
        F.col("id_vivienda"),
        F.col(CODE),
        F.col("precio_pounds").alias("old_precio_pounds"),
        F.col("precio_metro_cuadrado").alias("old_precio_metro_cuadrado"),
        F.col("tamano").alias("stored_tamano"),
    )

    def matched(lines: DataFrame) -> DataFrame:
        return winning_lines(lines).join(stored, CODE, "left").withColumn(
            "_changed",
            F.col("id_vivienda").isNotNull()
            & ~same_value("old_precio_metro_cuadrado", "precio_metro_cuadrado"),
        )

    # The join leaves pairs partitioned by code, so this aggregate adds no shuffle.
    status = matched(batch.select(*BATCH_ORDER, CODE, "precio_metro_cuadrado")).groupBy(CODE).agg(
        F.first("file_name").alias("file_name"),
        F.first("line_no").alias("line_no"),
        F.count("id_vivienda").alias("_matches"),
        F.max("_changed").alias("_any_changed"),
    )
    won = status.select(
        *LINE_KEY,
        CODE,
        F.when(F.col("_matches") == 0, F.lit("insert"))
        .when(F.col("_any_changed"), F.lit("update"))
        .otherwise(F.lit("unchanged"))
        .alias("action"),
        F.lit(None).cast("string").alias("reason"),
    )
    return Classified(batch=batch, lines=won.unionByName(losing_lines(batch, batch_winners(batch))), pairs=matched(batch))


def inserts_of(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("id_vivienda").isNull()).select(*BATCH_ORDER, *S.CLEAN_COLUMNS)


def updates_of(pairs: DataFrame) -> DataFrame:
    return pairs.filter("_changed").select(
        *BATCH_ORDER,
        "id_vivienda",
        CODE,
        "old_precio_pounds",
        "precio_pounds",
        "precio_metro_cuadrado",
        "stored_tamano",
    )


def apply_updates(listings: DataFrame, updates: DataFrame, now: str | Column) -> DataFrame:
    """Set price, unit price and modification time of the updated listings; keep the rest.

    ``now`` may be a column of ``updates``. A left join on the id; the update set is broadcast when its counted size is
    small, so the listings table is rewritten without a shuffle.
    """
    upd = updates.select(
        "id_vivienda",
        F.col("precio_pounds").alias("_new_price"),
        F.col("precio_metro_cuadrado").alias("_new_unit"),
        _ts(now).alias("_now"),
        F.lit(True).alias("_upd"),
    )
    hit = F.col("_upd").isNotNull()
    out = join_small(listings, upd, "id_vivienda", "left")
    return out.select(
        *[
            F.when(hit, F.col("_new_price")).otherwise(F.col(c)).alias(c)
            if c == "precio_pounds"
            else F.when(hit, F.col("_new_unit")).otherwise(F.col(c)).alias(c)
            if c == "precio_metro_cuadrado"
            else F.when(hit, F.col("_now")).otherwise(F.col(c)).alias(c)
            if c == "fecha_modificacion"
            else F.col(c)
            for c in S.LISTING_COLUMNS
        ]
    )


def with_new_ids(rows: DataFrame, start: int | Column) -> DataFrame:
    """Cleaned batch rows with consecutive ``id_vivienda`` from ``start`` in batch order."""
    return assign_ids(rows, [*BATCH_ORDER], id_col="id_vivienda", start=start)


def as_listing_rows(rows: DataFrame, now: str | Column, modified: bool = False) -> DataFrame:
    """Rows with an id and the 19 cleaned columns as listing rows created at ``now``.

    The modification time is ``now`` too when ``modified``, else null; nothing is retired.
    """
    stamp = _ts(now)
    none = F.lit(None).cast("timestamp_ntz")
    audit = {
        "fecha_creacion": stamp,
        "fecha_modificacion": stamp if modified else none,
        "fecha_baja": none,
    }
    return rows.select(*[audit[c].alias(c) if c in audit else F.col(c) for c in S.LISTING_COLUMNS])


def history_rows(rows: DataFrame, order: list[str], start: int | Column, created: Column) -> DataFrame:
    """History rows for ``rows`` (id_vivienda, precio_pounds, code) with ids from ``start``."""
    with_ids = assign_ids(rows, order, id_col="id_precio", start=start)
    return with_ids.select(
        "id_precio",
        "id_vivienda",
        F.col("precio_pounds").cast("double").alias("precio_pounds"),
        created.alias("fecha_creacion"),
        F.lit(None).cast("timestamp_ntz").alias("fecha_modificacion"),
        F.lit(None).cast("timestamp_ntz").alias("fecha_baja"),
        F.col(CODE).cast("string").alias(CODE),
    )


def merge_listings(
    listings: DataFrame, history: DataFrame, batch: DataFrame, now: str | Column = S.DEFAULT_NOW
) -> MergeResult:
    """Merge a cleaned batch into the listings, logging one history row per insert and update."""
    return MergeResult(classify(batch, listings), listings, history, now)


def reprice_listings(
    listings: DataFrame, batch: DataFrame, now: str | Column = S.DEFAULT_NOW, active_only: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Update-only merge: (new listings table, updated listings with old and new price).

    Codes that match no listing are ignored. By default only active listings are
    matched and retired ones are left alone; ``active_only=False`` reprices them too.
    Of the batch only codes and prices are read. The updates are written once, for both results.
    """
    prices = batch.select(*BATCH_ORDER, CODE, "precio_pounds", "precio_metro_cuadrado")
    updates = stage(classify(prices, listings, active_only).updates, "price-updates")
    return apply_updates(listings, updates, now), updates


def unit_price_history(updates: DataFrame, now: str | Column = S.DEFAULT_NOW) -> DataFrame:
    """History rows that log the new unit price times the stored area as the price."""
    return updates.select(
        "id_vivienda",
        CODE,
        price_from_unit("precio_metro_cuadrado", "stored_tamano").alias("precio_pounds"),
        _ts(now).alias("fecha_creacion"),
    )


def initial_load(batch: DataFrame, now: str | Column = S.DEFAULT_NOW) -> tuple[DataFrame, DataFrame]:
    """First load into empty tables: (listings, history).

    Every distinct cleaned line becomes a listing, null and repeated codes
    included, with ids 1, 2, 3, … in batch order; each gets one opening history
    row with ``id_precio = id_vivienda``.
    """
    rows = with_new_ids(batch, 1)
    listings = as_listing_rows(rows, now)
    history = listings.select(
        F.col("id_vivienda").alias("id_precio"),
        "id_vivienda",
        "precio_pounds",
        "fecha_creacion",
        F.lit(None).cast("timestamp_ntz").alias("fecha_modificacion"),
        F.lit(None).cast("timestamp_ntz").alias("fecha_baja"),
        CODE,
    )
    return listings, history


def add_listings(
    listings: DataFrame, batch: DataFrame, now: str | Column = S.DEFAULT_NOW
) -> DataFrame:
    """Already-clean rows appended under new ids above every stored id; no history.

    Both creation and modification time are ``now``. Returns the appended rows.
    """
    rows = with_new_ids(batch, next_id(listings, "id_vivienda"))
    return as_listing_rows(rows, now, modified=True)


def seed_history(
    history: DataFrame, listings: DataFrame, codes: DataFrame, now: str | Column = S.DEFAULT_NOW
) -> DataFrame:
    """Opening history rows for the active listings whose code is in ``codes``.

    ``codes`` is a one-column frame of ``code_vivienda``. Returns the new rows only.
    """
    hits = (
        listings.filter(active() & F.col(CODE).isNotNull())
        .join(codes.filter(F.col(CODE).isNotNull()).distinct(), CODE, "left_semi")
        .select("id_vivienda", "precio_pounds", CODE)
    )
    return history_rows(hits, ["id_vivienda"], next_id(history, "id_precio"), _ts(now))
