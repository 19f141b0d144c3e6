SELECT CellId, reason FROM quarantine
