"""Analytics beyond the marts: where and when supplies go unrecorded, down to individual deliveries."""
