"""Forecast model training, storage and inference. Spark builds, scales and routes the inputs."""
