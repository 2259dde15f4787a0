SELECT key, payload AS value FROM envelopes
