"""carewise: cohort and time-to-event analysis of longitudinal care records on Spark.

The package turns a table with one row per child and fiscal year into cohorts,
population comparisons, adoption spells and a Cox proportional-hazards model of
return to care, all as Spark DataFrame jobs.

Modules:

- ``sources``: the record schema, readers, batch and incremental ingest, keyed upserts.
- ``functions``: column expressions (date parsing, recodes, safe ratios).
- ``operators``: cohorts, histories, spells, prevalence, data-quality reports.
- ``survival``: design matrix, Cox fit, concordance and adjusted curves.
- ``streaming``: Structured Streaming jobs over arriving extract rows.
- ``plans``: named analyses that read a folder of tables and return DataFrames.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run on Python workers (Arrow batch code of the survival jobs)
# are shipped by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
