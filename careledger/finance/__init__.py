"""Finance reports and controls: revenue gap size, root causes and exceptions to resolve."""
