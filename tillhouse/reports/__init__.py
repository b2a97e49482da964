"""Business reports on the current rows. Every report counts each order and order line once."""
