"""Training, persistence and scoring for models of contract opcode ``counts``."""
