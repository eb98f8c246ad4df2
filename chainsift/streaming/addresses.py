"""Incrementally update the address book from the chain, the registry and the token catalogue."""

from chainsift.address_book import AddressBook, extract_address_facts
from chainsift.sources.tables import Tables
from chainsift.store import Store
from chainsift.streaming.runner import AVAILABLE_NOW_TRIGGER, start_foreach_batch


def refresh_address_book(tables: Tables, store: Store) -> AddressBook:
    """Merge all available source data into the store's address book and return it.

    Jobs call this before building messages to avoid using stale address data. The stream resumes
    from its checkpoint in the store, so no input is processed twice.
    """
    with store.updating_addresses:
        facts = extract_address_facts(tables.stream)
        start_foreach_batch(
            facts, store, "addresses", AVAILABLE_NOW_TRIGGER, store.addresses.merge
        ).awaitTermination()
    return store.addresses
