"""Parse and deduplicate master files that contain both customer and state records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievehouse.functions.casts import to_integer
from sievehouse.functions.fields import empty_to_null, is_blank, split_up_to_last_value
from sievehouse.operators.columns import evaluate_once
from sievehouse.operators.components import connected_components
from sievehouse.operators.joins import with_group_aggregates
from sievehouse.operators.near_duplicates import find_pairs_within_one_edit
from sievehouse.runtime.scratch import materialize
from sievehouse.schemas import CUSTOMER_FIELDS, STATE_FIELDS

CUSTOMER = "customer"
STATE = "state"
NEITHER = "neither"

CUSTOMER_DETAILS = ("fname", "lname", "age", "profession")


def _with_fields(lines: DataFrame) -> DataFrame:
    line = F.col("line_text")
    return evaluate_once(
        lines.filter(~is_blank(line)), fields=split_up_to_last_value(line)
    )


def _raw_field_values() -> list[Column]:
    return [F.get("fields", position) for position in range(len(CUSTOMER_FIELDS))]


def _kind_by_filled_fields() -> Column:
    values = [empty_to_null(value) for value in _raw_field_values()]
    is_customer = F.concat(*values).isNotNull()
    is_state = F.coalesce(*values[len(STATE_FIELDS) :]).isNull()
    return F.when(is_customer, CUSTOMER).when(is_state, STATE).otherwise(NEITHER)


def _record_columns(values: list[Column]) -> list[Column]:
    return [
        F.when(F.col("kind") == kind, value).alias(name)
        for kind, field_names in ((CUSTOMER, CUSTOMER_FIELDS), (STATE, STATE_FIELDS))
        for name, value in zip(field_names, values)
    ]


def split_by_filled_fields(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into its record ``kind`` and that kind's columns. Empty fields become null.

    A customer record has its first five fields populated. In a state record, fields three to five are empty.
    """
    values = [empty_to_null(value) for value in _raw_field_values()]
    classified = evaluate_once(_with_fields(lines), kind=_kind_by_filled_fields())
    return classified.select("*", *_record_columns(values)).drop("line_text", "fields")


def route_by_field_count(lines: DataFrame) -> DataFrame:
    """Assign each non-blank line a ``kind`` based on its field count, ignoring trailing empty fields.

    ``rules_agree`` indicates whether :func:`split_by_filled_fields` assigns the same kind.
    """
    n_fields = F.size("fields")
    kind = F.when(n_fields == len(CUSTOMER_FIELDS), CUSTOMER).when(
        n_fields == len(STATE_FIELDS), STATE
    )
    classified = _with_fields(lines).withColumn("kind", kind.otherwise(NEITHER))
    return classified.select(
        *lines.drop("line_text").columns,
        n_fields.alias("n_fields"),
        "kind",
        *_record_columns(_raw_field_values()),
        (F.col("kind") == _kind_by_filled_fields()).alias("rules_agree"),
    )


def customers(master: DataFrame) -> DataFrame:
    """Return the customer rows of parsed master data. ``custnum`` is ``custid`` as an integer, or null if invalid."""
    customer_rows = master.filter(F.col("kind") == CUSTOMER).drop("kind", *STATE_FIELDS)
    return evaluate_once(customer_rows, custnum=to_integer(F.col("custid")))


def states(master: DataFrame) -> DataFrame:
    """Return the state rows of parsed master data.

    Truncated customer lines can also be classified as states, so the row count is unbounded.
    """
    return master.filter(F.col("kind") == STATE).select(*STATE_FIELDS)


def get_current_customers(
    customer_rows: DataFrame, previous_snapshot: DataFrame | None = None
) -> DataFrame:
    """Return the latest record for each valid ``custnum``, by file path and then line number.

    ``n_lines`` is the customer's total number of source lines. ``previous_snapshot`` is an earlier result, built
    from different lines, to merge the new rows into.
    """
    versions = (
        customer_rows.filter(F.col("custnum").isNotNull())
        .drop("custid")
        .withColumn("n_lines", F.lit(1))
    )
    if previous_snapshot is not None:
        versions = versions.unionByName(previous_snapshot)
    latest = F.max(F.struct("file_path", "line_no", *CUSTOMER_DETAILS))
    return versions.groupBy("custnum").agg(
        *(
            latest[name].alias(name)
            for name in (*CUSTOMER_DETAILS, "file_path", "line_no")
        ),
        F.sum("n_lines").alias("n_lines"),
    )


def get_current_states(master: DataFrame) -> DataFrame:
    """Return the latest name for each state code in parsed master data, by file path and then line number."""
    state_rows = master.filter((F.col("kind") == STATE) & F.col("stated").isNotNull())
    return state_rows.groupBy("stated").agg(
        F.max_by("statedesc", F.struct("file_path", "line_no")).alias("statedesc")
    )


def build_correction_history(customer_rows: DataFrame) -> DataFrame:
    """Return one row per field change between a customer's successive files, using their last line in each file."""
    last_line = F.max(F.struct("line_no", "file_path", *CUSTOMER_DETAILS)).alias("new")
    versions = (
        customer_rows.filter(F.col("custnum").isNotNull())
        .groupBy("custnum", "file_path")
        .agg(last_line)
    )
    # Pre-aggregation limits each window partition to one row per file, however many lines a customer has.
    compared = versions.withColumn(
        "old", F.lag("new").over(Window.partitionBy("custnum").orderBy("file_path"))
    )
    stack_args = [
        expr
        for name in CUSTOMER_DETAILS
        for expr in (F.lit(name), F.col("old")[name], F.col("new")[name])
    ]
    changes = compared.filter(F.col("old").isNotNull()).select(
        "custnum",
        "file_path",
        "new.line_no",
        F.stack(F.lit(len(CUSTOMER_DETAILS)), *stack_args).alias(
            "field_name", "old_value", "new_value"
        ),
        F.col("old.file_path").alias("previous_file_path"),
    )
    return changes.filter("old_value != new_value")


def _normalized_name() -> Column:
    return F.lower(F.concat_ws(" ", "fname", "lname"))


def find_likely_duplicate_customers(snapshot: DataFrame) -> DataFrame:
    """Return customer pairs with the same age and profession whose lowercased names are within edit distance 1."""
    pairs = find_pairs_within_one_edit(
        snapshot, "custnum", _normalized_name(), equal_in=["age", "profession"]
    )
    return pairs.toDF("custnum_a", "custnum_b", "name_distance")


def with_survivors(snapshot: DataFrame) -> DataFrame:
    """Map each customer to the ID and attributes of the surviving record in its duplicate cluster.

    Clusters are the connected components of the :func:`find_likely_duplicate_customers` pairs. The latest record
    survives, and ``n_ids`` is the cluster size. Customers with identical match keys (normalized name, age and
    profession) are linked through one representative to avoid generating all their pairs.
    """
    keyed = snapshot.withColumn(
        "spelling", F.struct(_normalized_name().alias("name"), "age", "profession")
    )
    grouped = materialize(
        with_group_aggregates(
            keyed, ["spelling"], ["custnum"], F.min("custnum").alias("first_alike")
        )
    )
    edges = find_likely_duplicate_customers(
        grouped.filter("custnum = first_alike")
    ).drop("name_distance")
    components = connected_components(
        edges.union(
            grouped.select("first_alike", "custnum").filter("custnum != first_alike")
        )
    )
    labelled = snapshot.join(components.toDF("custnum", "person"), "custnum", "left")
    members = materialize(
        labelled.withColumn("person", F.coalesce("person", "custnum"))
    )
    survivor = F.max(
        F.struct("file_path", "line_no", "custnum", *CUSTOMER_DETAILS)
    ).alias("survivor")
    return with_group_aggregates(members, ["person"], ["custnum"], survivor).select(
        "custnum",
        F.col("survivor.custnum").alias("survivor_custnum"),
        *(f"survivor.{name}" for name in CUSTOMER_DETAILS),
        F.col("group_size").alias("n_ids"),
    )
