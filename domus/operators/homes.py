"""Recognising stored homes in the listing feed, whose messages carry no codes.

A home is known by its address, neighbourhood and type, without regard to case and
surrounding white space, and by its room counts, floors, area and year. These eight values,
nulls included, form one key on which messages and listings are grouped and joined.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus import schemas as S
from domus.functions import active, same_value
from domus.operators.joins import join_small
from domus.operators.keys import assign_ids, next_id, stage
from domus.operators.merge import history_rows
from domus.operators.messages import MESSAGE_KEY, decode_listing_messages, listing_rows_from_messages

_TEXTS = ["direccion", "vecindario", "tipo_vivienda"]
_NUMBERS = ["n_dormitorios", "n_banos", "n_plantas", "tamano", "ano_construccion"]
_WHITE_SPACE = " \t\n\x0b\f\r"
_ARRIVAL = ["msg_timestamp", *MESSAGE_KEY]
PRICES = ["precio_pounds", "precio_metro_cuadrado"]


def home_key() -> Column:
    """The home that a message or listing describes, as one text; equal for two rows exactly if they describe the same."""
    texts = [F.lower(F.btrim(F.col(c), F.lit(_WHITE_SPACE))) for c in _TEXTS]
    values = [*texts, *[F.col(c).cast("string") for c in _NUMBERS]]
    # lengths keep the values apart, whatever they hold
    return F.concat(*[F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


class FeedMerge:
    """What merging a listing feed into the listings does: a report, the new tables and the rejects.

    Per home, the message that arrived last counts. It reprices each active listing of the home whose unit
    price differs, or becomes a listing if the home has none. Merging the same messages again changes nothing.

    A home with a large share of all messages is no single task's burden: its last message is found by an
    aggregate that starts within each task, and the report joins written tables, which Spark splits where a key is
    too frequent. Prices and new rows carry their message's time of arrival.
    """

    def __init__(self, messages: DataFrame, listings: DataFrame, history: DataFrame):
        self._stored, self._history = listings, history
        decoded = decode_listing_messages(messages.dropDuplicates(MESSAGE_KEY))
        self.invalid = decoded.filter("reason is not null").select(*MESSAGE_KEY, "reason", "payload")
        rows = listing_rows_from_messages(decoded).withColumn("msg_timestamp", F.col("fecha_creacion"))
        self._messages = stage(rows.withColumn("home", F.when(F.col("direccion").isNotNull(), home_key())), "feed")

    @cached_property
    def _newest(self) -> DataFrame:
        """The last message of each home."""
        named = self._messages.filter("home is not null")
        last = named.groupBy("home").agg(F.max(F.struct(*_ARRIVAL)).alias("_last"))
        return named.join(last.select("_last.msg_partition", "_last.msg_offset"), MESSAGE_KEY, "left_semi")

    @cached_property
    def _pairs(self) -> DataFrame:
        """Each home's last message with each of its active listings, or with none."""
        stored = self._stored.filter(active() & F.col("direccion").isNotNull())
        stored = stored.select(home_key().alias("home"), "id_vivienda", F.col("precio_metro_cuadrado").alias("_unit"), "code_vivienda")
        changed = F.col("id_vivienda").isNotNull() & ~same_value("_unit", "precio_metro_cuadrado")
        return stage(self._newest.join(stored, "home", "left").withColumn("_changed", changed), "feed-pairs")

    @property
    def report(self) -> DataFrame:
        """One row per valid message: its key, ``action``, and ``n_listings``, the home's active listings before the merge."""
        homes = self._pairs.groupBy("home").agg(
            F.count("id_vivienda").alias("n_listings"),
            F.max("_changed").alias("_any"),
            F.first(F.struct(*MESSAGE_KEY)).alias("_last"),
        )
        action = (
            F.when(F.col("home").isNull(), F.lit("rejected"))
            .when(F.struct(*MESSAGE_KEY) != F.col("_last"), F.lit("superseded"))
            .when(F.col("n_listings") == 0, F.lit("insert"))
            .when(F.col("_any"), F.lit("update"))
            .otherwise(F.lit("unchanged"))
        )
        seen = self._messages.select(*MESSAGE_KEY, "home").join(stage(homes, "feed-homes"), "home", "left")
        return seen.select(*MESSAGE_KEY, action.alias("action"), F.coalesce("n_listings", F.lit(0)).cast("bigint").alias("n_listings"))

    @property
    def rejects(self) -> DataFrame:
        """Messages that can't be merged, each with the reason."""
        nameless = self._messages.filter("home is null").select(*MESSAGE_KEY, F.lit("no_address").alias("reason"))
        return self.invalid.unionByName(nameless, allowMissingColumns=True)

    @cached_property
    def _inserted(self) -> DataFrame:
        new = self._pairs.filter("id_vivienda is null").drop("id_vivienda")
        return assign_ids(new, _ARRIVAL, id_col="id_vivienda", start=next_id(self._stored, "id_vivienda"))

    @property
    def listings(self) -> DataFrame:
        """The whole new listings table."""
        new = {"fecha_modificacion": F.lit(None).cast("timestamp_ntz"), "fecha_baja": F.lit(None).cast("timestamp_ntz")}
        inserted = self._inserted.select(*[new[c].alias(c) if c in new else F.col(c) for c in S.LISTING_COLUMNS])
        values = F.struct(*PRICES, F.col("msg_timestamp").alias("fecha_modificacion")).alias("_new")
        changed = self._pairs.filter("_changed").select("id_vivienda", values)
        merged = join_small(self._stored, changed, "id_vivienda", "left")
        repriced = [*PRICES, "fecha_modificacion"]
        value = lambda c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
        return merged.select(*[value(c) if c in repriced else F.col(c) for c in S.LISTING_COLUMNS]).unionByName(inserted)

    @property
    def new_history(self) -> DataFrame:
        """One row per new or repriced listing."""
        columns = [*_ARRIVAL, "id_vivienda", "precio_pounds", "code_vivienda"]
        logged = self._inserted.select(columns).unionByName(self._pairs.filter("_changed").select(columns))
        return history_rows(logged, [*_ARRIVAL, "id_vivienda"], next_id(self._history, "id_precio"), F.col("msg_timestamp"))
