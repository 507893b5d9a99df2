"""tessera: sparse matrix and graph analytics as Spark DataFrame jobs.

Matrix products and summaries, least-label propagation and connected components,
single- and multi-source shortest distances, link change streams, and the text readers,
writers and table workflows around them.  Every operator is a DataFrame -> DataFrame
function built from Spark's own expressions, joins, aggregates and windows.
"""

__version__ = "0.1.0"
