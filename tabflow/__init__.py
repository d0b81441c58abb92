"""tabflow: a PySpark library that takes tabular data from raw source to evaluated model.

Every operator is a function from DataFrame to DataFrame (or to a small fitted state
that is applied as literals), so the steps compose with ``df.transform`` and run as
ordinary Spark SQL / MLlib plans on a cluster.

Sub-packages:

* ``sources``   -- reading tables, CSV and JDBC scans and sinks, read-through caching
* ``functions`` -- column expressions (missing values, recodes, hashing) and the
                   distribution functions used for p-values
* ``operators`` -- relational helpers, profiling, quantiles, cleaning, splitting,
                   scaling, encoding, statistics, regression, clustering, chart data
* ``plans``     -- end-to-end jobs over the home-value and shopper tables
* ``streaming`` -- the incremental "latest sale per parcel" job
"""

__version__ = "0.3.0"
