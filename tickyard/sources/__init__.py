"""Feed decoders, journals, replay and subscriptions."""
