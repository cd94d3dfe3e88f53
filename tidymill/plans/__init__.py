"""Business rules and batch jobs for sales, the price list, store readings and table exchange."""
