"""The users API as set operations over a log of calls.

Calls apply in ``call_id`` order: add (``POST /all_users``), replace the five
fields (``PUT /user``) and retire (``DELETE /user``). Rather than replaying the
log one call at a time, the final state of every user is computed with
aggregates that Spark pre-aggregates per task, so a user with a huge share of
the calls never becomes a single hot task:

* the fields are those of the last valid replace, else the stored ones;
* the retirement time is that of the last retire, else the stored one;
* the modification time is that of the last call that changed a value. A
  replace changes a value when its fields differ from the fields before it; the
  last such call is the first of the trailing run of replaces equal to the final
  fields (or none when that run starts the log and equals the stored fields).
  Retires work the same way on the retirement time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus import schemas as S
from domus.functions import boolean_text
from domus.operators import api as A
from domus.operators.keys import assign_ids, next_id

FIELDS = S.USER_FIELDS
_BODY = "struct<" + ", ".join(f"{f}:string" for f in FIELDS) + ">"


@dataclass
class UserChanges:
    users: DataFrame  # the resulting users table
    rejects: DataFrame  # call_id, reason


def _fields_from_body() -> list[Column]:
    doc = F.from_json("body", _BODY)
    return [
        (boolean_text(doc[f]) if f == "recibir_emails" else doc[f]).alias(f) for f in FIELDS
    ]


def missing_keys(body: str | Column = "body") -> Column:
    """The required user keys absent from a JSON body, in declared order, joined by ', '.

    An explicit null counts as present; a body that is not a JSON object gives 'unparsable'.
    """
    keys = A.body_keys(body)
    missing = F.filter(F.array(*[F.lit(f) for f in FIELDS]), lambda k: ~F.array_contains(keys, k))
    return F.when(keys.isNull(), F.lit("unparsable")).when(
        F.size(missing) > 0, F.array_join(missing, ", ")
    )


def validate_replace_calls(api: DataFrame) -> DataFrame:
    """Replace-user calls whose body lacks required keys: ``call_id``, ``missing``."""
    calls = A.calls(api, "PUT", "/user")
    return calls.select("call_id", missing_keys().alias("missing")).filter(F.col("missing").isNotNull())


def _struct(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{f}").alias(f) for f in FIELDS])


def apply_user_calls(users: DataFrame, api: DataFrame) -> UserChanges:
    """Apply add, replace and retire calls to the users table, with audit times."""
    base_id = next_id(users, "id_usuario")
    adds_all = A.calls(api, "POST", "/all_users")
    adds = assign_ids(
        adds_all.filter(A.body_is_object()).select("call_id", "received_at", *_fields_from_body()),
        ["call_id"],
        id_col="id_usuario",
        start=base_id,
    )
    # Every user with the call from which it exists (-1 for stored users).
    people = users.select(
        "id_usuario", *FIELDS, *S.AUDIT_COLUMNS, F.lit(-1).cast("bigint").alias("_born")
    ).unionByName(
        adds.select(
            "id_usuario",
            *FIELDS,
            F.col("received_at").alias("fecha_creacion"),
            F.col("received_at").alias("fecha_modificacion"),
            F.lit(None).cast("timestamp_ntz").alias("fecha_baja"),
            F.col("call_id").alias("_born"),
        )
    )
    put = A.with_ids(A.calls(api, "PUT", "/user"), "user_id")
    replaces = put.filter(
        F.col("user_id_n").isNotNull() & missing_keys().isNull()
    ).select("call_id", "received_at", F.col("user_id_n").alias("id_usuario"), *_fields_from_body())
    dele = A.with_ids(A.calls(api, "DELETE", "/user"), "user_id")
    retires = dele.filter(F.col("user_id_n").isNotNull()).select(
        "call_id", "received_at", F.col("user_id_n").alias("id_usuario")
    )
    born = people.select("id_usuario", "_born")
    replaces = replaces.join(born, "id_usuario").filter(F.col("call_id") > F.col("_born")).drop("_born")
    retires = retires.join(born, "id_usuario").filter(F.col("call_id") > F.col("_born")).drop("_born")

    # Replaces: final fields and the call of the last change.
    rep_last = replaces.groupBy("id_usuario").agg(
        F.max_by(_struct(), "call_id").alias("_final"),
    )
    rep = replaces.join(rep_last, "id_usuario")
    differs = ~_struct().eqNullSafe(F.col("_final"))
    rep_marks = rep.groupBy("id_usuario").agg(
        F.first("_final").alias("_final"),
        F.max(F.when(differs, F.col("call_id"))).alias("_last_diff"),
    )
    rep_change = (
        rep.join(rep_marks.select("id_usuario", "_last_diff"), "id_usuario")
        .filter(F.col("_last_diff").isNull() | (F.col("call_id") > F.col("_last_diff")))
        .groupBy("id_usuario")
        .agg(F.min_by("received_at", "call_id").alias("_rep_at"), F.min("call_id").alias("_rep_call"))
    )
    rep_state = rep_marks.join(rep_change, "id_usuario")

    # Retires: final retirement time and the call of the last change.
    ret_last = retires.groupBy("id_usuario").agg(F.max_by("received_at", "call_id").alias("_baja"))
    ret = retires.join(ret_last, "id_usuario")
    ret_marks = ret.groupBy("id_usuario").agg(
        F.first("_baja").alias("_baja"),
        F.max(F.when(~F.col("received_at").eqNullSafe(F.col("_baja")), F.col("call_id"))).alias("_last_rdiff"),
    )
    ret_change = (
        ret.join(ret_marks.select("id_usuario", "_last_rdiff"), "id_usuario")
        .filter(F.col("_last_rdiff").isNull() | (F.col("call_id") > F.col("_last_rdiff")))
        .groupBy("id_usuario")
        .agg(F.min_by("received_at", "call_id").alias("_ret_at"), F.min("call_id").alias("_ret_call"))
    )
    ret_state = ret_marks.join(ret_change, "id_usuario")

    s = people.join(rep_state, "id_usuario", "left").join(ret_state, "id_usuario", "left")
    has_rep = F.col("_final").isNotNull()
    has_ret = F.col("_baja").isNotNull()
    # A change needs a value that differs from the one before the first call of the run.
    rep_changed = has_rep & (F.col("_last_diff").isNotNull() | ~_struct().eqNullSafe(F.col("_final")))
    ret_changed = has_ret & (F.col("_last_rdiff").isNotNull() | ~F.col("fecha_baja").eqNullSafe(F.col("_baja")))
    rep_call = F.when(rep_changed, F.col("_rep_call"))
    ret_call = F.when(ret_changed, F.col("_ret_call"))
    last_change_at = (
        F.when(rep_call.isNotNull() & (ret_call.isNull() | (rep_call > ret_call)), F.col("_rep_at"))
        .when(ret_call.isNotNull(), F.col("_ret_at"))
    )
    result = s.select(
        "id_usuario",
        *[F.when(has_rep, F.col("_final")[f]).otherwise(F.col(f)).alias(f) for f in FIELDS],
        "fecha_creacion",
        F.coalesce(last_change_at, F.col("fecha_modificacion")).alias("fecha_modificacion"),
        F.when(has_ret, F.col("_baja")).otherwise(F.col("fecha_baja")).alias("fecha_baja"),
    )

    known = people.select("id_usuario", F.lit(True).alias("_known"), "_born")
    rejects = (
        adds_all.filter(~A.body_is_object()).select("call_id", F.lit("unparsable").alias("reason"))
        .unionByName(
            put.filter(F.col("user_id_n").isNull()).select("call_id", F.lit("invalid_id").alias("reason"))
        )
        .unionByName(
            put.filter(F.col("user_id_n").isNotNull() & missing_keys().isNotNull()).select(
                "call_id", F.concat(F.lit("missing: "), missing_keys()).alias("reason")
            )
        )
        .unionByName(
            dele.filter(F.col("user_id_n").isNull()).select("call_id", F.lit("invalid_id").alias("reason"))
        )
        .unionByName(
            put.unionByName(dele)
            .filter(F.col("user_id_n").isNotNull())
            .join(known, F.col("user_id_n") == F.col("id_usuario"), "left")
            .filter(F.col("_known").isNull() | (F.col("call_id") <= F.col("_born")))
            .select("call_id", F.lit("unknown_user").alias("reason"))
        )
    )
    return UserChanges(users=result, rejects=rejects)
