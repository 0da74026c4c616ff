"""Operations dashboard metrics, computed from log documents."""
