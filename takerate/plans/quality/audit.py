"""Source table audits: declared data quality checks, duplicate keys and referential integrity."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.functions.money import zero_if_null
from takerate.functions.text import null_if_empty, concat_key
from takerate.operators.checks import validate
from takerate.operators.sizing import (
    repartition_for_tasks,
    get_task_count_for_files,
    tasks_sized_for,
)
from takerate.plans.orders.attribution import concat_line_id
from takerate.plans.orders.book import distinct_order_product_links
from takerate.queries import query
from takerate.scratch import materialize
from takerate.session import run_concurrently, create_literal_df
from takerate.sources.metadata import SourceFile, read_metadata
from takerate.sources.tables import Tables, folder_tables

# Expected unique key columns for each table.
UNIQUE_KEYS = {
    "pedido": ("id_pedido", "id_parceiro"),
    "item_pedido": ("id_pedido", "id_produto"),
    "cliente": ("id_cliente",),
    "cidade": ("id_cidade",),
    "estado": ("id_estado",),
    "parceiro": ("nm_parceiro",),
    "filial": ("ds_filial",),
}

# (child table, column, parent table); the column has the same name in both tables.
FOREIGN_KEYS = (
    ("pedido", "id_pedido", "item_pedido"),
    ("pedido", "id_parceiro", "parceiro"),
    ("pedido", "id_cliente", "cliente"),
    ("pedido", "id_filial", "filial"),
    ("item_pedido", "id_pedido", "pedido"),
    ("item_pedido", "id_produto", "produto"),
    ("produto", "id_subcategoria", "subcategoria"),
    ("subcategoria", "id_categoria", "categoria"),
    ("filial", "id_cidade", "cidade"),
    ("cidade", "id_estado", "estado"),
)


def run_declared_checks(
    tables: Tables, metadata: Mapping[str, SourceFile]
) -> DataFrame:
    """Run and log every check in the metadata, returning one row per check."""
    dfs = {name: tables[name] for name in metadata}
    spark = next(iter(dfs.values())).sparkSession
    results = run_concurrently(
        spark,
        lambda name: validate(name, dfs[name], metadata[name].checks, fatal=False),
        dfs,
    )
    schema = "table_name string, column_name string, check_name string, n_rows bigint, bad_rows bigint, passed boolean"
    return create_literal_df(spark, chain.from_iterable(results), schema)


def find_duplicate_keys(
    table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return duplicate key values with their total and distinct row counts."""
    variants = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return (
        variants.groupBy(concat_key(*key_columns).alias("key_value"))
        .agg(F.sum("copies").alias("n_rows"), F.count("*").alias("n_variants"))
        .filter(F.col("n_rows") > 1)
        .select(F.lit(table_name).alias("table_name"), "*")
    )


def count_orphans(
    tables: Tables, foreign_keys: Sequence[tuple[str, str, str]] = FOREIGN_KEYS
) -> DataFrame:
    """Count rows with a null or orphaned id for each foreign key. All keys share a single shuffle of their ids."""

    def select_ids(fk_index: int, table: str, column: str, n_refs: int) -> DataFrame:
        return tables[table].select(
            F.lit(fk_index).alias("link"),
            F.col(column).alias("id"),
            F.lit(n_refs).alias("uses"),
        )

    id_dfs = [
        id_df
        for fk_index, (table, column, parent) in enumerate(foreign_keys)
        for id_df in (
            select_ids(fk_index, table, column, n_refs=1),
            select_ids(fk_index, parent, column, n_refs=0),
        )
    ]
    ref_counts = (
        reduce(DataFrame.union, id_dfs)
        .groupBy("link", "id")
        .agg(
            F.sum("uses").alias("uses"),
            (F.col("id").isNotNull() & (F.min("uses") > 0)).alias("orphan"),
        )
    )
    counts = ref_counts.groupBy("link").agg(
        F.sum("uses").alias("n_rows"),
        F.sum(F.when(F.col("id").isNull(), F.col("uses"))).alias("n_null"),
        F.sum(F.when(F.col("orphan"), F.col("uses"))).alias("n_orphan_rows"),
        F.count_if("orphan").alias("n_orphan_ids"),
    )
    fk_metadata = create_literal_df(
        counts.sparkSession,
        [
            (fk_index, table, column)
            for fk_index, (table, column, _) in enumerate(foreign_keys)
        ],
        "link int, table_name string, column_name string",
    )
    return fk_metadata.join(counts, "link", "left").select(
        "table_name",
        "column_name",
        *(zero_if_null(name).alias(name) for name in counts.drop("link").columns)
    )


def find_line_id_collisions(tables: Tables) -> DataFrame:
    """Return concatenated line ids shared by multiple (order, product, partner) combinations."""
    # Group size is bounded: an id of at most 60 characters can be split into three parts in fewer than 1,800 ways.
    triples = distinct_order_product_links(tables, "id_parceiro").withColumn(
        "order_unique_id", concat_line_id()
    )
    return (
        repartition_for_tasks(
            triples,
            get_task_count_for_files(tables["pedido"], tables["item_pedido"]),
            "order_unique_id",
        )
        .withColumn(
            "n_triples", F.count("*").over(Window.partitionBy("order_unique_id"))
        )
        .filter(F.col("n_triples") > 1)
        .groupBy("order_unique_id", "n_triples")
        .agg(
            F.sort_array(
                F.collect_list(concat_key("id_pedido", "id_produto", "id_parceiro"))
            ).alias("triples")
        )
    )


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Profile each column: missing and distinct counts, min and max string length, and most frequent value."""
    string_columns = [
        null_if_empty(F.col(name).cast("string")).alias(name) for name in df.columns
    ]
    counts = (
        df.select(string_columns)
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    value, frequency = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("negated"), value))
    )
    profile = counts.groupBy("column_name").agg(
        F.sum(frequency).alias("n_rows"),
        zero_if_null(F.sum(F.when(value.isNull(), frequency))).alias("n_missing"),
        F.count(value).alias("n_distinct"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["negated"]).alias("top_rows"),
    )
    return profile.select(F.lit(table_name).alias("table_name"), "*")


@query
def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column to help choose data quality checks and identify hot keys."""
    tables = folder_tables(spark, data_dir)
    return reduce(
        DataFrame.union,
        (profile_columns(name, tables[name]) for name in read_metadata()),
    )


@query
def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of every declared null and uniqueness check."""
    return run_declared_checks(folder_tables(spark, data_dir), read_metadata())


@query
def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unique key violations; more than one variant means the rows conflict."""
    tables = folder_tables(spark, data_dir)
    dfs = {name: tables[name] for name in UNIQUE_KEYS}
    duplicates = (
        find_duplicate_keys(name, dfs[name], key_columns)
        for name, key_columns in UNIQUE_KEYS.items()
    )
    with tasks_sized_for(*dfs.values()):
        return materialize(reduce(DataFrame.union, duplicates))


@query
def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that joins would silently drop because of a null or orphaned foreign key."""
    return count_orphans(folder_tables(spark, data_dir))


@query
def order_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct order lines whose flat-rate ids collide because the id has no separator."""
    return find_line_id_collisions(folder_tables(spark, data_dir))
