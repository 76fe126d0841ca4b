"""Generic DataFrame operators with no higher-education domain logic."""
