"""DataFrame -> DataFrame building blocks. Each works on tables; the stream forms live in
:mod:`eventlens.streaming`."""
