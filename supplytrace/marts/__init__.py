"""The three published marts (events, monthly gaps, coverage indicators) and the reports derived from them."""
