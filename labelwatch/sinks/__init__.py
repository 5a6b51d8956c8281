"""Writers: the request topic folder, the statistics store and the prediction log."""
