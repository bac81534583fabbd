"""Statistical models over the microdata. Each is fitted without sampling, using aggregates or Spark MLlib."""
