"""clvforge: company-level customer lifetime value on Spark.

The package turns a business-to-business order history and its customer and
company dimensions into per-company purchase summaries, fits customer-base
models (BG/NBD, BG/CNBD-k, MBG/CNBD-k, Pareto/NBD and Gamma-Gamma spend) as
distributed aggregations, scores expected orders, activity and profit, and
rolls precomputed customer value up to companies, trade codes and cleaned
company names.

Layout:

* ``sources``    readers with declared schemas, export parsing, CSV and JDBC sinks
* ``functions``  column expressions (dates, special functions, text)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs that read a table folder and return a DataFrame
* ``streaming``  incremental versions of the purchase log and summaries
"""

__version__ = "0.1.0"
