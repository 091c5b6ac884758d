"""Jobs that mask, erase or expire personal data."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.keys import pack_keys, unpack_keys
from tillroll.plans.core.dimensions import union_platforms
from tillroll.plans.core.schemas import prepare_for_storage
from tillroll.plans.warehouse import Warehouse
from tillroll.session import run_named_in_parallel
from tillroll.sources.tables import (
    resolve_output_folder,
    read_table,
    write_output,
    write_table,
)
