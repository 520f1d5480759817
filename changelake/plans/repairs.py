"""Repairing what capture damaged in the change log, and telling renamed columns from dropped ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.images import image_fields, is_json_object, plain_number
from changelake.operators.contracts import AUDIT_COLUMNS, Contract
from changelake.operators.intermediate import materialize
from changelake.operators.ordered import SEGMENT, as_of, segment_keys, with_carry
from changelake.plans.audits import plain_key
from changelake.plans.changes import KEY, log_at
from changelake.session import run_dir
from changelake.sources.bus import append_log
from changelake.sources.log import read_table
from changelake.sources.tables import write_fresh
from changelake.spec import CUSTOMERS, DELETE, ENVELOPE_COLUMNS, UPDATE, WRITES

NUMBER_TYPES = ("bigint", "integer", "decimal(18,2)")
# Fields that capture is known to have renamed: table, wrong name, right name.
RENAMED = (CUSTOMERS.name, "mail", "email")
QUOTED_NUMBER = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def per_table(values: dict[str, list[str]]) -> Column:
    """The list of names that belongs to an event's table; NULL for other tables."""
    entries = [c for table, names in values.items() for c in (F.lit(table), F.array(*[F.lit(n) for n in names]).cast("array<string>"))]
    return F.try_element_at(F.create_map(*entries), F.col("table_name")) if entries else F.lit(None).cast("array<string>")


def repaired_image(image: str, numbers: Column) -> Column:
    """The image with known wrong names put right and quoted numbers in the columns ``numbers`` unquoted.

    An image that needs neither keeps its text, and is not parsed if its text shows that.
    """
    table, wrong, right = RENAMED
    text = lambda v: F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
    quoted = lambda k, v: F.coalesce(F.array_contains(numbers, k) & F.regexp_like(text(v), F.lit(QUOTED_NUMBER)), F.lit(False))
    number = lambda v: F.coalesce(text(v).try_cast("decimal(38,2)").cast("variant"), v)

    def repaired(fields: Column) -> Column:
        misnamed = (F.col("table_name") == table) & F.map_contains_key(fields, wrong) & ~F.map_contains_key(fields, right)
        name = lambda k: F.when(k == wrong, right).otherwise(k)
        values = F.transform_values(fields, lambda k, v: F.when(quoted(k, v), number(v)).otherwise(v))
        unquoted = F.when(F.size(F.map_filter(fields, quoted)) > 0, F.to_json(values))
        return F.when(misnamed, F.to_json(F.transform_keys(values, lambda k, _: name(k)))).otherwise(unquoted)

    # A backslash could hide a name or a number.
    suspicious = F.regexp_like(image, F.lit(rf'\\|"{wrong}"|"-?[0-9]+(\.[0-9]{{1,2}})?"'))
    return F.coalesce(F.when(suspicious, once(image_fields(image), repaired)), F.col(image))


def repair_events(log: DataFrame, contract: Contract, rows_per_segment: int | None = None) -> DataFrame:
    """Every event once, repaired, with the names of its ``changed`` columns and whether it is ``rejected``.

    Keys lose leading zeros, images are put right one by one, and an unreadable image is
    taken from the neighbouring event of the same row, which holds the same state.  An
    event whose row is still unreadable or breaks the contract is rejected.  Tables
    outside the contract stay as they are.
    """
    columns = contract.columns
    numbers = per_table({t: [c for c, kind in cols if kind in NUMBER_TYPES] for t, cols in columns.items()})
    needed = per_table({t: [c for c, _ in cols if c not in AUDIT_COLUMNS] for t, cols in columns.items()})
    ours = F.col("table_name").isin(*columns)
    all_digits = F.regexp_like("primary_key", F.lit("^[0-9]+$"))
    images = ("before_image", "after_image")
    events = log.select(*ENVELOPE_COLUMNS, *[F.col(c).alias(f"_{c}") for c in ("primary_key", *images)])
    events = events.withColumns({c: F.when(ours, repaired_image(c, numbers)).otherwise(F.col(c)) for c in images})
    events = events.withColumn("primary_key", F.when(ours & all_digits, plain_key("primary_key")).otherwise(F.col("primary_key")))

    seg = segment_keys(events, KEY, "sequence_number", rows_per_segment)
    w = Window.partitionBy(*KEY, SEGMENT).orderBy("sequence_number")
    seg = seg.withColumn("_copy", F.lag("sequence_number").over(w).eqNullSafe(F.col("sequence_number"))).where(~F.col("_copy"))
    state = F.struct("operation", *[F.when(is_json_object(c), F.col(c)).alias(c) for c in images])
    chained = with_carry(seg.withColumn("_row", state), KEY, "sequence_number", last_of=["_row"], first_of=["_row"])
    chained = chained.withColumns({
        "_previous": F.coalesce(F.lag("_row").over(w), F.col("_carry__row")),
        "_next": F.coalesce(F.lead("_row").over(w), F.col("_next__row")),
    })

    writes, follows = F.col("operation").isin(*WRITES), F.col("operation").isin(UPDATE, DELETE)
    from_previous = F.when(ours & follows & F.col("_previous.operation").isin(*WRITES), F.col("_previous.after_image"))
    from_next = F.when(ours & writes & F.col("_next.operation").isin(UPDATE, DELETE), F.col("_next.before_image"))
    repaired = chained.withColumns({
        "before_image": F.coalesce("_row.before_image", from_previous, "before_image"),
        "after_image": F.coalesce("_row.after_image", from_next, "after_image"),
    })
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in ("after_image", "before_image", "primary_key")]
    repaired = repaired.withColumn("_fields", image_fields("after_image"))
    fields = F.col("_fields")
    lacking = F.size(F.array_except(needed, F.map_keys(fields))) > 0
    is_number = lambda v: F.regexp_like(F.schema_of_variant(v), F.lit("^(BIGINT|DECIMAL|DOUBLE|FLOAT|VOID)"))
    no_number = F.exists(numbers, lambda c: ~is_number(F.try_element_at(fields, c)))
    rejected = ours & writes & (fields.isNull() | lacking | no_number)
    return repaired.select(*ENVELOPE_COLUMNS, F.array_compact(F.array(*changed)).alias("changed"), F.coalesce(rejected, F.lit(False)).alias("rejected"))


def repair_change_log(spark: SparkSession, root: str, rows_per_segment: int | None = None) -> DataFrame:
    """The change log repaired, so that replay and validation see every change.

    Accepted events are written as a new log and rejected ones to a quarantine table;
    the original log stays as it is.  Returns all events with what was changed.
    """
    contract = Contract.load(read_table(spark, root, "schema_contract"))
    events = materialize(repair_events(log_at(spark, root), contract, rows_per_segment), "repaired_events")
    append_log(events.where("NOT rejected").select(*ENVELOPE_COLUMNS), run_dir(spark, "bronze/repaired"))
    write_fresh(events.where("rejected"), "bronze/quarantine")
    return events


def renamed_columns(spark: SparkSession, root: str, rows_per_segment: int | None = None) -> DataFrame:
    """Unknown fields that carry on the values of a missing contract column: renamed, not dropped.

    Each event that lacks a column but has an unknown field is compared with the last
    value of that column in the same row.  Field values are read only of rows with such events.
    """
    contract = Contract.load(read_table(spark, root, "schema_contract"))
    columns = per_table({t: [c for c, _ in cols] for t, cols in contract.columns.items()})
    log = log_at(spark, root).where(F.col("table_name").isin(*contract.columns) & F.col("operation").isin(*WRITES))
    values = F.transform_values(image_fields("after_image"), lambda _, v: F.to_json(plain_number(v)))
    lacks_one = lambda names: (F.size(F.array_except(columns, names)) > 0) & (F.size(F.array_except(names, columns)) > 0)

    unknown = F.map_entries(F.map_filter("values", lambda k, _: ~F.array_contains("columns", k)))
    suspects = log.where(once(F.map_keys(image_fields("after_image")), lacks_one))
    suspects = suspects.select(*KEY, "sequence_number", columns.alias("columns"), values.alias("values"))
    suspects = suspects.select(*KEY, "sequence_number", F.array_except("columns", F.map_keys("values")).alias("missing"), unknown.alias("unknown"))
    missing = F.explode(F.when(F.size("unknown") > 0, F.col("missing"))).alias("column_name")
    suspects = suspects.select(*KEY, "sequence_number", missing, "unknown").dropDuplicates([*KEY, "sequence_number", "column_name"])
    suspects = materialize(suspects, "rename_suspects")

    known = log.join(suspects.select(*KEY).distinct(), KEY, "left_semi")
    known = known.select(*KEY, "sequence_number", F.explode(values).alias("column_name", "old"))
    lookup = [*KEY, "column_name"]
    known = materialize(known.join(suspects.select(*lookup).distinct(), lookup, "left_semi"), "rename_history")
    found = as_of(suspects, known, lookup, "sequence_number", "old", rows_per_segment)
    found = found.select("table_name", "column_name", "sequence_number", "old", F.explode("unknown").alias("new"))
    compared = F.coalesce((F.col("old") != "null") & (F.col("new.value") != "null"), F.lit(False))
    return found.groupBy("table_name", "column_name", F.col("new.key").alias("new_name")).agg(
        F.count("*").alias("n_suspects"),
        F.count_if(compared).alias("n_compared"),
        F.count_if(compared & (F.col("old") == F.col("new.value"))).alias("n_equal"),
        F.min("sequence_number").alias("first_sequence"),
    ).where("n_equal > 0")
