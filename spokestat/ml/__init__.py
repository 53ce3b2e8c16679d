"""Trip-duration model: features, training, saving and scoring (Spark MLlib)."""
