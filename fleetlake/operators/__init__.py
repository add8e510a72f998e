"""DataFrame-to-DataFrame operators; they serve batch and streaming input alike where stateless."""
