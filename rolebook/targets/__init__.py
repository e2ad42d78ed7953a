"""Contact table implementations backed by the Spark catalog or a relational database."""
