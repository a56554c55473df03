"""Identity resolution for customer records with different or missing ids."""
