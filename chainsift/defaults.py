"""Default values for job parameters."""

# Ethereum, BNB Smart Chain and Polygon.
CHAINS = ("0x1", "0x38", "0x89")

# The chain that all messages, requests, predictions and internal transactions belong to.
SCORED_CHAIN = "0x38"

# Start of the extracted history, in epoch seconds: 2023-10-10 00:00 UTC.
CUTOFF = 1696896000

# Number of contracts published per discovery run.
DISCOVERY_SIZE = 100

# Maximum length of each transaction list in a contract message.
LIST_CAP = 10_000
