"""Graph and similarity analysis of games and accounts."""
