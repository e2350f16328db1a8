"""Cox proportional-hazards regression, concordance and adjusted curves as Spark jobs.

Work that grows with the rows runs on executors; the driver only holds sums
whose size is set by the model (number of distinct times by number of
coefficients squared).
"""
