"""Loading the marketplace tables under their declared schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import SCHEMAS, TABLES


def table_path(root: str, table: str) -> str:
    """Where a table lives below a folder of tables (one Parquet dataset each)."""
    return f"{root.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, root: str, table: str = "order_reviews",
               fmt: str = "parquet") -> DataFrame:
    """Load one of the nine tables from a folder of tables, typed as declared.

    The review table is the default because its free text (quotes, emoji,
    line breaks, outer spaces) is the hardest to carry unchanged.
    """
    suffix = "parquet" if fmt == "parquet" else fmt
    return read_table_file(spark, f"{root.rstrip('/')}/{table}.{suffix}", table, fmt)


def read_table_file(spark: SparkSession, path: str, table: str,
                    fmt: str = "parquet") -> DataFrame:
    """Read one table from its own location under its declared schema.

    Parquet files must store exactly the declared column names and types; a
    different type is an error rather than a silent cast. CSV is read with
    RFC 4180 quoting; review text may span lines, so that table is read in
    multi-line mode (which cannot split a file, so convert it to Parquet
    once). In CSV only a bare ``\\N`` stands for NULL,
    keeping quoted empty strings distinct from NULL, and values that do not
    parse make the read fail.
    """
    if table not in SCHEMAS:
        raise ValueError(f"unknown table {table!r}; expected one of {TABLES}")
    schema = SCHEMAS[table]
    if fmt == "parquet":
        # One read: the files' own schema must equal the declared one.
        df = spark.read.parquet(path)
        _check_types(df, table)
    elif fmt == "csv":
        df = (spark.read.schema(schema)
              .option("header", True).option("escape", '"').option("quote", '"')
              .option("multiLine", table == "order_reviews")
              .option("mode", "FAILFAST").option("nullValue", "\\N")
              .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
              .csv(path))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return df


def _check_types(df: DataFrame, table: str) -> None:
    expected = [(f.name, f.dataType) for f in SCHEMAS[table].fields]
    actual = [(f.name, f.dataType) for f in df.schema.fields]
    if expected != actual:
        raise TypeError(f"{table}: stored schema {actual} differs from declared {expected}")


class Marketplace:
    """The nine tables, each a DataFrame or a function that opens it.

    Tables given as functions are opened on first use, so a report that reads
    three tables never lists or checks the files of the other six.
    """

    def __init__(self, order_headers: "Table", customers: "Table", order_items: "Table",
                 order_payments: "Table", order_reviews: "Table", products: "Table",
                 sellers: "Table", category_translation: "Table", geolocation: "Table",
                 clean_reviews: DataFrame | None = None,
                 bucketed_by: dict[str, str] | None = None,
                 facts: dict[str, DataFrame] | None = None):
        self._tables = {"order_headers": order_headers, "customers": customers,
                        "order_items": order_items, "order_payments": order_payments,
                        "order_reviews": order_reviews, "products": products,
                        "sellers": sellers, "category_translation": category_translation,
                        "geolocation": geolocation}
        #: The stored cleaned review table, when a job has already written it.
        self.clean_reviews = clean_reviews
        #: Table -> column its storage is bucketed by, for tables read bucketed.
        self.bucketed_by = dict(bucketed_by or {})
        #: Stored intermediate facts of these tables, by the name of the function
        #: that makes them.
        self.facts = dict(facts or {})

    def table(self, name: str) -> DataFrame:
        """The named table, opened on first use."""
        value = self._tables[name]
        if not isinstance(value, DataFrame):
            value = self._tables[name] = value()
        return value

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)

    def items(self):
        """(name, DataFrame) for all nine tables, opening them."""
        return [(t, self.table(t)) for t in TABLES]

    def replace(self, **tables) -> "Marketplace":
        """A bundle with some tables (or the clean reviews) swapped."""
        values = dict(self._tables)
        clean = tables.pop("clean_reviews", self.clean_reviews)
        layout = {t: c for t, c in self.bucketed_by.items() if t not in tables}
        values.update(tables)
        return Marketplace(**values, clean_reviews=clean, bucketed_by=layout)

    def with_facts(self, facts: dict[str, DataFrame]) -> "Marketplace":
        """The same tables, with more stored facts."""
        return Marketplace(**self._tables, clean_reviews=self.clean_reviews, bucketed_by=self.bucketed_by,
                           facts={**self.facts, **facts})


Table = "DataFrame | Callable[[], DataFrame]"


def load_marketplace(spark: SparkSession, root: str) -> Marketplace:
    """Read all nine tables from ``root/<table>.parquet``."""
    def opener(t: str):
        return lambda: read_table_file(spark, table_path(root, t), t)
    return Marketplace(**{t: opener(t) for t in TABLES})


def marketplace(spark: SparkSession, tables: "str | Marketplace") -> Marketplace:
    """Accept either a folder of tables or an already loaded bundle."""
    if isinstance(tables, Marketplace):
        return tables
    return load_marketplace(spark, tables)
