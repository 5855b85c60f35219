"""An append-only star schema for reporting tools: an offer fact table with hotel and room dimensions."""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from lodgelake.functions.columns import all_not_null
from lodgelake.jobs.concurrency import run_concurrently
from lodgelake.offers import crawl_days, crawled_on
from lodgelake.operators.joins import anti_join, attach
from lodgelake.schemas import DELIVERY, DELIVERY_FIELD, HOTEL_KEY, SILVER
from lodgelake.sources.scratch import staged
from lodgelake.sources.tables import Table, TableSpec
from lodgelake.sources.warehouse import Warehouse

# Stride between surrogate keys within a partition. It exceeds the partition count, so keys cannot collide.
_KEY_STEP = 1 << 20
# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one member per distinct combination of `attributes` and the surrogate key `key`."""

    name: str
    key: str
    attributes: tuple[str, ...]

    @property
    def spec(self) -> TableSpec:
        fields = [
            StructField(self.key, LongType(), False),
            *(SILVER[name] for name in self.attributes),
        ]
        return TableSpec(self.name, StructType(fields), (self.key,))


DIMENSIONS = (
    Dimension("dim_hotel", "hotel_key", HOTEL_KEY),
    Dimension(
        "dim_room",
        "room_key",
        ("room_type_name", "room_type_breakfast", "room_type_cancellation"),
    ),
)
_SURROGATE_KEY_FIELDS = [dimension.spec.schema[0] for dimension in DIMENSIONS]
_MEASURES = [
    field
    for field in SILVER
    if not any(field.name in dimension.attributes for dimension in DIMENSIONS)
]
_FACT_SCHEMA = StructType([*_SURROGATE_KEY_FIELDS, *_MEASURES])
FACTS = TableSpec("fact_offer", StructType([*_FACT_SCHEMA, DELIVERY_FIELD]))


class StarSchema:
    """The fact and dimension tables in a warehouse's gold database. Missing tables are created on initialization."""

    def __init__(self, warehouse: Warehouse):
        self.dimensions = {
            dimension: warehouse.gold.table(dimension.spec) for dimension in DIMENSIONS
        }
        self.facts = warehouse.gold.table(FACTS)

    def add_deliveries(self, offers: DataFrame) -> None:
        """Append each delivery's new dimension members and facts in order, skipping rows that contain a null.

        Members are written before the facts that reference them, and each append inserts only missing rows. Replaying
        a delivery or interrupting the job therefore never changes a surrogate key or duplicates a fact.
        """
        complete = offers.where(all_not_null(SILVER.names))
        deduplicated = complete.groupBy(SILVER.names).agg(
            F.min(DELIVERY).alias(DELIVERY)
        )
        observation = Observation()
        deduplicated = deduplicated.observe(
            observation, crawl_days(per=DELIVERY).alias("days")
        )
        # Each row is kept only in its first delivery, so facts appended by this call cannot duplicate each other.
        existing_facts = self.facts.read_so_far()
        loaders = [_DimensionLoader(*entry) for entry in self.dimensions.items()]
        with staged(
            deduplicated, "first-deliveries", partition_by=DELIVERY
        ) as staged_offers:
            crawl_days_by_delivery = defaultdict(list)
            for delivery, day in observation.get["days"]:
                crawl_days_by_delivery[delivery].append(day)
            for delivery in sorted(crawl_days_by_delivery):
                batch = staged_offers.where(col(DELIVERY) == delivery)
                run_concurrently(
                    staged_offers.sparkSession,
                    [partial(loader.add, batch) for loader in loaders],
                )
                self._add_facts(
                    batch,
                    existing_facts.where(crawled_on(crawl_days_by_delivery[delivery])),
                )

    def read(self) -> DataFrame:
        """Return one denormalized row per fact, with both surrogate keys, the silver columns and its first delivery."""
        df = self.facts.read()
        for dimension, table in self.dimensions.items():
            df = df.join(table.read(), dimension.key)
        return df.select(
            *(dimension.key for dimension in DIMENSIONS), *SILVER.names, DELIVERY
        )

    def _add_facts(self, df: DataFrame, existing_facts: DataFrame) -> None:
        for dimension, table in self.dimensions.items():
            df = attach(df, table.read(), dimension.attributes)
        self.facts.append(
            anti_join(df, existing_facts, _FACT_SCHEMA.names).sortWithinPartitions(
                "crawled_date"
            )
        )


class _DimensionLoader:
    """Appends to a dimension during one load. As the table's only writer, it reads the maximum key just once."""

    def __init__(self, dimension: Dimension, table: Table):
        self._dimension, self._table = dimension, table
        self._last = table.read().agg(F.max(dimension.key)).first()[0] or 0

    def add(self, df: DataFrame) -> None:
        """Append new members with keys above the current maximum. Keys are generated per partition and have gaps."""
        key = self._dimension.key
        attributes = self._dimension.attributes
        observation = Observation()
        key_offset = (
            monotonically_increasing_id() % (1 << _ROW_BITS) * _KEY_STEP
            + spark_partition_id()
        )
        new_members = anti_join(
            df.select(*attributes).distinct(), self._table.read(), attributes
        )
        keyed = new_members.withColumn(key, self._last + 1 + key_offset).observe(
            observation, F.max(key).alias("last")
        )
        if self._table.append(keyed).stored:
            self._last = observation.get["last"]
