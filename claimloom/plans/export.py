"""Export the loaded graph as CSV files for bulk import into a property-graph database."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.plans.graph import EDGES, NODES, POST, Element, read_element
from claimloom.sources.files import Folder
from claimloom.sources.scratch import run_concurrently
from claimloom.sources.store import Store

# Use the ASCII unit separator, since names and ids may contain any printable character.
ARRAY_DELIMITER = "\x1f"


def _property_column(name: str, sql_type: str) -> Column:
    property_type = (
        sql_type.removeprefix("array<").removesuffix(">").replace("bigint", "long")
    )
    if not sql_type.startswith("array<"):
        return F.col(name).alias(f"{name}:{property_type}")
    joined = F.array_join(F.col(name).cast("array<string>"), ARRAY_DELIMITER)
    return joined.alias(f"{name}:{property_type}[]")


def _identity_columns(element: Element) -> list[Column]:
    def build_node_id(column: str, role: str, node: Element) -> Column:
        # Post ids are the only ids that are not unique across communities.
        columns = ["subreddit", column] if node is POST else [column]
        return F.concat_ws("/", *columns).alias(f":{role}({node.label})")

    if not element.ends:
        return [
            build_node_id(element.keys[-1], "ID", element),
            element.label_column().alias(":LABEL"),
        ]
    roles = zip(("START_ID", "END_ID"), element.ends)
    endpoint_ids = [build_node_id(column, role, node) for role, (column, node) in roles]
    return [*endpoint_ids, element.label_column().alias(":TYPE")]


def export_graph(graph: Store, output_dir: str) -> None:
    """Write the latest version to a new directory as ``<table>/*.csv`` and ``<table>.header.csv``."""
    version_number = graph.version().number
    destination = Folder(graph.spark.sparkContext, output_dir)

    def export_element(element: Element) -> None:
        df = read_element(graph, element, version_number)
        df = df.select(
            *_identity_columns(element),
            *[_property_column(*column) for column in df.dtypes],
        )
        df.write.csv(
            f"{destination.location}/{element.table}",
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        destination.create_text(
            f"{element.table}.header.csv", ",".join(df.columns) + "\n"
        )

    run_concurrently(
        graph.spark, *[partial(export_element, element) for element in [*NODES, *EDGES]]
    )
