"""Export orders as nested documents in JSON Lines format for downstream services."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.plans.orders.attribution import item_attribution
from takerate.queries import query
from takerate.scratch import new_folder

DOCUMENT_SCHEMA = """
    id_pedido bigint,
    partners array<struct<
        id_parceiro: bigint,
        vr_total_pago: decimal(18,2),
        items: array<struct<id_produto: bigint, quantidade: int, vr_unitario: decimal(18,2)>>
    >>
"""


def _collect_sorted(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def build_order_documents(attributed_items: DataFrame) -> DataFrame:
    """Build one document per order, with partners and their nested items sorted in ascending order."""
    return (
        attributed_items.groupBy("id_pedido", "id_parceiro", "vr_total_pago")
        .agg(_collect_sorted("id_produto", "quantidade", "vr_unitario").alias("items"))
        .groupBy("id_pedido")
        .agg(_collect_sorted("id_parceiro", "vr_total_pago", "items").alias("partners"))
    )


def flatten(documents: DataFrame) -> DataFrame:
    """Explode the documents into one row per item, with 1-based partner and item positions."""
    return (
        documents.select(
            "id_pedido", F.posexplode("partners").alias("partner_index", "partner")
        )
        .select("id_pedido", "partner_index", "partner.*")
        .select("*", F.posexplode("items").alias("item_index", "item"))
        .select(
            "id_pedido",
            (F.col("partner_index") + 1).alias("partner_position"),
            (F.col("item_index") + 1).alias("item_position"),
            "id_parceiro",
            "vr_total_pago",
            "item.*",
        )
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported documents with an explicit schema to preserve precision, failing on malformed records."""
    return spark.read.schema(DOCUMENT_SCHEMA).json(folder, mode="FAILFAST")


@query
def order_documents_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the attributed orders to a new folder as JSON Lines and return the items read back from it."""
    folder = folder or new_folder(spark, "order-documents")
    build_order_documents(item_attribution(spark, data_dir)).write.json(folder)
    return flatten(read_documents(spark, folder))
