"""Warehouse tables: lifecycle management, validated loading with quarantine, and physical layout."""

from playmart.warehouse.catalog import Warehouse

__all__ = ["Warehouse"]
