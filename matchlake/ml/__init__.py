"""Match outcome model trained with Spark ML."""
