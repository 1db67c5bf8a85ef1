"""railpulse: batch and streaming analytics for rail operations data on Spark.

Two families of jobs are built from reusable DataFrame operators:

* log issues: match application log lines against a catalog of known issues,
  throttle repeats per account, count issues per day and find the issues that
  stay in the daily top three for days running;
* delay refunds: match sold tickets to train calls, price the delay refund of
  every ticket, report per passenger and per station and weekday, and fit a
  regression model of the refund.

Every operator is a plain function over DataFrames written with Spark
built-ins, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
