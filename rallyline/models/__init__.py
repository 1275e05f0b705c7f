"""Models trained with Spark, and pluggable text models for commentary."""
