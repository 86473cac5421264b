"""Customer behaviour models fitted to purchase history."""
