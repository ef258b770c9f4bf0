"""Schemas and readers for the source tables."""

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from takerate.session import apply_defaults
from takerate.sources.files import exists
from takerate.sources.warehouse import Warehouse

SCHEMAS = {
    "pedido": (
        "id_pedido bigint, dt_pedido string, id_parceiro bigint, id_cliente bigint, id_filial bigint, "
        "vr_total_pago string"
    ),
    "item_pedido": "id_pedido bigint, id_produto bigint, quantidade string, vr_unitario string",
    "produto": "id_produto bigint, ds_produto string, id_subcategoria bigint",
    "subcategoria": "id_subcategoria bigint, ds_subcategoria string, id_categoria bigint",
    "categoria": "id_categoria bigint, ds_categoria string, perc_parceiro string",
    "filial": "id_filial bigint, ds_filial string, id_cidade bigint",
    "cidade": "id_cidade bigint, ds_cidade string, id_estado bigint",
    "estado": "id_estado bigint, ds_estado string",
    "cliente": "id_cliente bigint, nm_cliente string, flag_ouro string",
    "parceiro": "id_parceiro bigint, nm_parceiro string",
    "pedido_remessa": (
        "id_linha bigint, nr_remessa int, dt_recebido timestamp_ntz, nm_arquivo string, nr_linha bigint, "
        "ds_linha string"
    ),
    "acesso_log": "id_acesso bigint, dt_recebido timestamp_ntz, id_cliente bigint, cep string, ds_linha string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

Tables = Mapping[str, DataFrame]


class _LazyTables(Tables):
    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = open_table

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/NAME.parquet`` (a file or folder), falling back to the raw zone layout ``data_dir/NAME``."""
    apply_defaults(spark)
    typed_path = f"{data_dir}/{name}.parquet"
    raw_path = f"{data_dir}/{name}"
    if exists(spark, typed_path) or not exists(spark, raw_path):
        return spark.read.schema(SCHEMAS[name]).parquet(typed_path)
    string_schema = ", ".join(
        f"{column} string" for column in StructType.fromDDL(SCHEMAS[name]).names
    )
    return with_numeric_ids(
        spark.read.schema(string_schema).parquet(raw_path, recursiveFileLookup=True)
    )


def folder_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return a lazy mapping of the source tables in ``data_dir``, keyed by name."""
    return _LazyTables(lambda name: read_table(spark, data_dir, name))


def raw_zone_tables(warehouse: Warehouse) -> Tables:
    """Return a lazy mapping of the source tables in the warehouse's raw zone, keyed by name."""
    return _LazyTables(lambda name: with_numeric_ids(warehouse.raw(name).read()))


def with_numeric_ids(raw_df: DataFrame) -> DataFrame:
    """Cast the ``id_*`` columns of an all-string table to bigint. Invalid values become null."""
    id_cols = [name for name in raw_df.columns if name.startswith("id_")]
    return raw_df.withColumns(
        {name: F.col(name).try_cast("bigint") for name in id_cols}
    )
