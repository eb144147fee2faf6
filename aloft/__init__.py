"""aloft: flight-delay prediction and delay analytics on Spark DataFrames.

The package reads raw on-time flight lines and daily airport weather lines,
cleans and validates them, derives calendar, departure-hour and holiday
features, joins flights to the weather of their origin airport and day, and
trains and evaluates classifiers that predict departures leaving 15 minutes
late or more.  Everything is expressed with the DataFrame API, pyspark.ml and
Structured Streaming so that Catalyst plans the work and it scales out with
the cluster.

Layout:

* ``aloft.sources``   - readers that bind raw delivered lines by position.
* ``aloft.functions`` - column expressions (parsing, calendar, labels, text).
* ``aloft.operators`` - DataFrame -> DataFrame building blocks.
* ``aloft.plans``     - end-to-end jobs over a folder of tables.
* ``aloft.streaming`` - incremental jobs with checkpoints and exactly-once sinks.
"""

__version__ = "0.1.0"
