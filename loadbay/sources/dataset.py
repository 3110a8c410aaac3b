"""The sales dataset: a folder of Parquet tables, each named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.scratch import new_scratch_folder
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.landing import LandingTables
from loadbay.storage import Location

SCHEMAS = {
    "landing_objects": "object_key string, size_bytes bigint, last_modified timestamp_ntz",
    "landing_records": "object_key string, record_no bigint, record_text string",
    "bucket_events": (
        "event_id bigint, object_key string, event_type string, source_key string, "
        "size_bytes bigint, event_time timestamp_ntz, received_at timestamp_ntz"
    ),
    "warehouse_orders": (
        "order_number bigint, line_number int, orderdate string, customer_id bigint, "
        "product_code string, quantity int, price_each decimal(10,2), order_status string, "
        "remarks string"
    ),
    "file_metadata": "id bigint, file_name string, load_timestamp timestamp_ntz",
    "source_orders": (
        "order_number bigint, customer_id bigint, order_date date, order_status string, "
        "remarks string, updated_at timestamp_ntz"
    ),
    "source_order_lines": (
        "order_number bigint, line_number int, product_code string, quantity int, "
        "price_each decimal(10,2)"
    ),
    "source_customers": (
        "customer_id bigint, customer_name string, country string, credit_limit decimal(10,2), "
        "is_active boolean, created_at timestamp_ntz"
    ),
    "source_products": (
        "product_code string, product_name string, product_line string, list_price decimal(10,2)"
    ),
    "order_changes": (
        "change_id bigint, order_number bigint, change_type string, changed_at timestamp_ntz, "
        "customer_id bigint, order_date date, order_status string, remarks string"
    ),
}

_BYTES_PER_MICRO_BATCH = 16 * 2**30


class Dataset:
    """Reads the tables in batch or streaming mode, or uses them to seed a scratch warehouse."""

    def __init__(self, spark: SparkSession, folder: Location | str):
        self.spark = spark
        self.folder = Location.of(folder)

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its schema from ``SCHEMAS``, or infer it if none is declared."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.location(name).uri)

    def stream(self, name: str) -> DataFrame:
        """Stream a table as files are added to it, in micro-batches of bounded size."""
        location = self.location(name)
        # The file stream source requires a directory or glob, so wrap a single file in a glob.
        path = (
            f"{self.folder.uri}/{{{location.name}}}"
            if location.info().is_file
            else location.uri
        )
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", _BYTES_PER_MICRO_BATCH).parquet(path)

    def landing(self) -> LandingTables:
        """Return the landing source backed by ``landing_objects`` and ``landing_records``."""
        objects_df = rename_key_to_file_name(self.table("landing_objects"))
        return LandingTables(
            objects_df, rename_key_to_file_name(self.table("landing_records"))
        )

    def record_stream(self) -> DataFrame:
        return rename_key_to_file_name(self.stream("landing_records"))

    def warehouse(self, **tables: str) -> Warehouse:
        """Create a scratch warehouse seeded from the named tables, which are never modified."""
        warehouse = Warehouse(self.spark, new_scratch_folder(self.spark))
        for target_table, source_table in tables.items():
            warehouse.attach(
                target_table,
                self.location(source_table),
                self.table(source_table).schema,
            )
        return warehouse


def rename_key_to_file_name(df: DataFrame) -> DataFrame:
    """Rename ``object_key`` to ``file_name``, the name used by the ledger and all reports."""
    return df.withColumnRenamed("object_key", "file_name")
