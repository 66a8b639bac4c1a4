"""Business reports on revenue, promotions and the order lifecycle."""
