"""Login-risk analytics on Spark.

Turns raw authentication log lines into sessions, profiles each user's habits,
fits per-user anomaly detectors (isolation forest, local outlier factor and
one-class SVM), gives every past, new or streaming login a verdict and
compares the detectors, all as DataFrame operators that handle every user in
one distributed job.
"""

__version__ = "0.1.0"
