"""Customer matching queries over the warehouse or extract directory at ``location``."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsmith.clock import AS_OF
from starsmith.matching import golden
from starsmith.operators.staging import materialize_result
from starsmith.plans.dimensions import CUSTOMER, describe_customers
from starsmith.plans.layers import read_cleansed, read_star
from starsmith.schemas import SALES
from starsmith.storage.scratch import scratch_scope
from starsmith.storage.warehouse import Warehouse
