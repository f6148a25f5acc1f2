"""Readers and decoders for input tables, raw HTTP responses, captured packets and topics."""
