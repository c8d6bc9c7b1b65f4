"""DataFrame operators over trades, messages, frames, symbols and means."""
