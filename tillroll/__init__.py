"""tillroll: daily retail order ELT and analytics on Apache Spark.

The package turns dated JSON feeds of products, users and carts into keyed
raw tables, derives a star schema with an incrementally maintained sales
fact, keeps type-2 change history, runs data-quality checks, answers revenue
and customer reports, and exports curated CSV.  Every operator is a function
from DataFrames to DataFrames; state carried between runs is passed in and
returned explicitly.
"""

__version__ = "0.1.0"
