"""hotgrid: accident hotspot analytics on Apache Spark.

Modules:

* ``hotgrid.functions``: native column expressions for weekdays, ETRS-TM35FIN map sheets and the
  EPSG:3067 projection.
* ``hotgrid.operators``: the k-means engine (exact local optima, many models per data pass) and
  nearest-centre assignment for given models.
* ``hotgrid.sources``: table readers, raw delivery-file parsers, a delimited-file reader and CSV sinks.
* ``hotgrid.plans``: the jobs, each taking a SparkSession and the folder of Parquet tables.
* ``hotgrid.streaming``: Structured Streaming versions of the loading, labelling and counting jobs.
* ``hotgrid.session``: session settings and the shared scratch folder.
"""

__version__ = "0.1.0"
