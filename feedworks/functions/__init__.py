"""Column expressions shared by the jobs; all built-in Spark functions, no UDFs."""

from feedworks.functions.scalars import *
