"""Rating analytics and baseline rating prediction on Spark DataFrames."""

__version__ = "0.1.0"
