"""Shared business logic for wallets, transactions, messages, requests and verdicts.

These are DataFrame transformations that do not depend on storage locations.
"""
