"""Incremental loading of denormalised events into a star schema with stable surrogate keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from footfall.operators.decode import decode_first
from footfall.operators.joins import join_lookup
from footfall.operators.ordered import with_row_index
from footfall.schemas import EVENT_FIELDS, event_schema
from footfall.sinks.ledger import Ledger
from footfall.sources.tables import read_messages, read_table
from footfall.storage import Folder, materialize, new_folder

DIMENSIONS = {
    "kind": ("biz_sys", "event_theme", "event_id"),
    "client": ("terminal", "phone_model", "app_version"),
    "user": ("event_subject",),
    "device": ("device_id",),
}
FACT_FIELDS = tuple(
    name
    for name in EVENT_FIELDS
    if not any(name in fields for fields in DIMENSIONS.values())
)


class StarSchema:
    """The ``f_event`` and ``d_<dimension>`` tables in a folder, stored as plain Parquet partitioned by load.

    Each load writes new dimension members before its facts to preserve referential integrity.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._loads = Folder(spark, f"{folder}/_loads")
        keys_ddl = ", ".join(f"{name}_key bigint" for name in DIMENSIONS)
        self.facts = Ledger(
            spark, f"{folder}/f_event", f"{keys_ddl}, {event_schema(FACT_FIELDS)}"
        )
        self.dimensions = {
            name: Ledger(
                spark,
                f"{folder}/d_{name}",
                f"{name}_key bigint, {event_schema(fields)}, first_load string",
            )
            for name, fields in DIMENSIONS.items()
        }

    def load(self, events: DataFrame, load_name: str) -> bool:
        """Append ``events`` as facts; skip the load and return False if ``load_name`` has already completed."""
        load_no = self.facts.next_batch_no()
        if any(
            self._loads.read_text(str(batch_no)) == load_name
            for batch_no in range(load_no)
        ):
            return False
        if all(table.next_batch_no() == load_no for table in self.dimensions.values()):
            self._loads.write_text(str(load_no), load_name)
        elif (interrupted_load := self._loads.read_text(str(load_no))) != load_name:
            raise RuntimeError(
                f"the load {interrupted_load!r} was interrupted; repeat it first"
            )

        facts = events.select(*EVENT_FIELDS)
        for name, fields in DIMENSIONS.items():
            table, key = self.dimensions[name], f"{name}_key"
            new_members = _find_new_members(
                events, table.read(before=load_no), fields, key
            )
            table.write(new_members.withColumn("first_load", lit(load_name)), load_no)
            facts = join_lookup(facts, table.read().drop("first_load"), fields).drop(
                *fields
            )
        return self.facts.write(facts, load_no)

    def members(self) -> DataFrame:
        """Return the members of all dimensions, each with the number of ``facts`` that reference its key."""

        def summarize_dimension(name: str) -> DataFrame:
            key = f"{name}_key"
            values = [*map(col, DIMENSIONS[name]), *[lit(None).cast("string")] * 2]
            member_counts = join_lookup(
                self.dimensions[name].read(),
                self.facts.read().groupBy(key).count(),
                [key],
            )
            return member_counts.select(
                lit(name).alias("dimension"),
                *(values[i].alias(f"value_{i + 1}") for i in range(3)),
                col(key).alias("member_key"),
                "first_load",
                coalesce("count", lit(0)).alias("facts"),
            )

        return reduce(DataFrame.union, map(summarize_dimension, DIMENSIONS))


def _find_new_members(
    events: DataFrame, existing: DataFrame, fields: Sequence[str], key: str
) -> DataFrame:
    """Return distinct combinations of ``fields`` not in ``existing``, assigning them the next surrogate keys."""
    new_members = join_lookup(
        events.select(*fields).distinct(), existing, fields, "left_anti"
    )
    return with_row_index(new_members, key).withColumn(
        key, col(key) + existing.count() + 1
    )


def event_star_schema_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the history and then the messages into a star schema; return the dimension members with fact counts."""
    star = StarSchema(spark, output_dir or new_folder(spark, "star-schema"))
    star.load(read_table(spark, data_dir, "event_history"), "history")
    star.load(
        materialize(
            decode_first(read_messages(spark, data_dir)).select(*EVENT_FIELDS),
            "decoded",
        ),
        "messages",
    )
    return star.members()
