"""saaslens: subscription-business analytics on Apache Spark.

Raw tables of a subscription software business (users, sessions, plans,
subscriptions, invoices, app events) are profiled, cleaned into staging
tables, modelled as a star schema and turned into business metrics:
conversion, retention, churn, lifetime value, recurring revenue and
active users.  Every step is a plain function from DataFrames to a
DataFrame built on Spark's own expressions, so Catalyst plans the work and
it scales out with the cluster.
"""

__version__ = "0.1.0"
