"""Detect suspicious health-insurance claims with Apache Spark.

``functions``  column expressions
``operators``  DataFrame transformations
``models``     model scoring and training
``sources``    table readers and writers
``plans``      batch jobs that compose the above
``streaming``  streaming jobs that process new data incrementally
"""

__version__ = "0.1.0"
