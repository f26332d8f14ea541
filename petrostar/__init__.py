"""Petroleum sales analytics on Spark.

The package turns landed JSON sales feeds into typed records, loads them into a
star schema of countries, products, years and sales with stable surrogate ids,
and answers reports over that star.  Everything is expressed with the Spark
DataFrame API so Catalyst plans the work and it scales out with the cluster.

Layout:

* ``functions`` - column expressions: JSON value coercion, validation reasons,
  period labels.
* ``sources`` - readers and writers: the landed feed, the stored star, JSON
  array files.
* ``operators`` - reusable relational building blocks: typed feed records,
  dense sequential ids, dimension members, key lookup, ranking, trends.
* ``plans`` - the named reports and jobs built from the above.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
