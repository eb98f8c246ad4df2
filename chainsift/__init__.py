"""Extract chain data and flag risky smart contracts with Apache Spark."""

__version__ = "0.2.0"
