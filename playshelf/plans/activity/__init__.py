"""Player activity and playtime analytics."""
