"""Models for sales and sensor readings. Training and scoring both run as Spark jobs."""
