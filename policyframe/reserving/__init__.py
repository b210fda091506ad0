"""Ultimate claim cost estimation: loss development, reserves, large-loss layers and the pending backlog."""
