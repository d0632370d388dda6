"""Helpers for inspecting which columns a physical plan shuffles or broadcasts."""

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_operator_input_columns(operator: str, df: DataFrame) -> list[set[str]]:
    """Return the input columns of each ``operator`` (e.g. ``Exchange``) in the plan of ``df``."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(
        rf"^\(\d+\) {operator}\nInput.*?: (.*)", plan.getvalue(), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]
