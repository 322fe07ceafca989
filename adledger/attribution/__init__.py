"""Methods for attributing orders to campaigns and channels."""
