"""Job monitoring: record monitor calls and derive events, alerts and run analyses from them."""
